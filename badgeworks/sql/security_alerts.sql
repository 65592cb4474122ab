-- uses: ev
WITH w AS (SELECT * FROM ev WHERE "timestamp" >= TIMESTAMP '2024-03-31 00:00:00' AND "timestamp" < TIMESTAMP '2024-04-01 00:00:00')
SELECT count(*) AS events,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE access_result = 'Denied') / count(*) END AS denied_rate,
  coalesce(count(*) FILTER (WHERE access_result = 'Denied') / nullif(count(*), 0) > 0.1, false) AS denied_alert,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE badge_status = 'Invalid') / count(*) END AS invalid_rate,
  coalesce(count(*) FILTER (WHERE badge_status = 'Invalid') / nullif(count(*), 0) > 0.05, false) AS invalid_alert,
  count(*) FILTER (WHERE device_status IS DISTINCT FROM 'normal') AS device_issues
FROM w
