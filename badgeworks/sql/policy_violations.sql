-- uses: ev
WITH crit AS (SELECT DISTINCT door_id FROM doors WHERE is_critical),
v AS (SELECT 'denied' AS type, door_id FROM ev WHERE access_result = 'Denied'
      UNION ALL SELECT 'no_badge', door_id FROM ev WHERE entry_without_badge
      UNION ALL SELECT 'held_open', door_id FROM ev WHERE door_held_open_time > 30 AND door_held_open_time < 9999),
t AS (SELECT * FROM (VALUES ('denied'), ('no_badge'), ('held_open')) x(type)),
g AS (SELECT type, count(*) AS violations, bool_or(crit.door_id IS NOT NULL) AS c FROM v LEFT JOIN crit USING (door_id) GROUP BY 1)
SELECT t.type, coalesce(violations, 0) AS violations, coalesce(violations, 0) / (SELECT count(*) FROM ev) AS rate,
  CASE WHEN coalesce(c, false) THEN 'high' ELSE 'medium' END AS severity
FROM t LEFT JOIN g USING (type)
