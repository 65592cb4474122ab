-- uses: ev
WITH u AS (SELECT * FROM ev WHERE access_result = 'Denied' OR badge_status = 'Invalid' OR entry_without_badge),
dh AS (SELECT door_id, hour("timestamp") AS h, count(*) AS c FROM u WHERE door_id IS NOT NULL GROUP BY 1, 2),
dm AS (SELECT door_id, CAST(arg_min(h, (-c, h)) AS INTEGER) AS modal_hour FROM dh GROUP BY 1),
th AS (SELECT hour("timestamp") AS h, count(*) AS c FROM u GROUP BY 1)
SELECT u.door_id, count(*) AS attempts, count(DISTINCT person_id) AS people, any_value(dm.modal_hour) AS modal_hour,
  CAST(NULL AS BIGINT) AS night, CAST(NULL AS BIGINT) AS weekend, CAST(NULL AS VARCHAR) AS level
FROM u JOIN dm USING (door_id) GROUP BY u.door_id
UNION ALL
SELECT NULL, count(*), count(DISTINCT person_id), (SELECT CAST(arg_min(h, (-c, h)) AS INTEGER) FROM th),
  count(*) FILTER (WHERE hour("timestamp") < 6 OR hour("timestamp") > 22), count(*) FILTER (WHERE isodow("timestamp") >= 6),
  CASE WHEN count(*) > 20 THEN 'high' WHEN count(*) > 5 THEN 'medium' ELSE 'low' END
FROM u
