-- uses: ev
WITH bad AS (SELECT * FROM ev WHERE badge_status IS DISTINCT FROM 'Valid'),
ds AS (SELECT door_id, badge_status, count(*) AS c FROM bad WHERE door_id IS NOT NULL AND badge_status IS NOT NULL GROUP BY 1, 2),
dm AS (SELECT door_id, arg_min(badge_status, (-c, badge_status)) AS modal_status FROM ds GROUP BY 1)
SELECT 'status' AS grouping, badge_status, CAST(NULL AS VARCHAR) AS door_id, count(*) AS events,
  CAST(NULL AS VARCHAR) AS modal_status, CAST(NULL AS DOUBLE) AS rate, CAST(NULL AS VARCHAR) AS level
FROM bad GROUP BY badge_status
UNION ALL
SELECT 'door', NULL, b.door_id, count(*), any_value(dm.modal_status), NULL, NULL
FROM bad b LEFT JOIN dm USING (door_id) WHERE b.door_id IS NOT NULL GROUP BY b.door_id
UNION ALL
SELECT 'total', NULL, NULL, (SELECT count(*) FROM bad), NULL, r,
  CASE WHEN r > 0.15 THEN 'high' WHEN r > 0.05 THEN 'medium' ELSE 'low' END
FROM (SELECT (SELECT count(*) FROM bad) / count(*) AS r FROM ev) t
