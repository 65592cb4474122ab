-- uses: ev
WITH r AS (SELECT event_id, lower(trim(access_result)) AS r FROM ev)
SELECT event_id, coalesce(r IN ('granted', 'success', 'true', '1'), false) AS in_set,
  coalesce(r IN ('granted', 'success'), false) AS named,
  coalesce(contains(r, 'grant') OR contains(r, 'success'), false) AS contains_success,
  coalesce(contains(r, 'den') OR contains(r, 'fail'), false) AS contains_failure
FROM r
