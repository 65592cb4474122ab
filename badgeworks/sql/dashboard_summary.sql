-- uses: ev
WITH p AS (SELECT person_id, count(*) c FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
d AS (SELECT door_id, count(*) c FROM ev WHERE door_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
        count(*) FILTER (WHERE access_result = 'Denied') AS denied, min("timestamp") AS first_time, max("timestamp") AS last_time FROM ev)
SELECT events, CASE WHEN events > 0 THEN (SELECT count(*) FROM p) END AS people,
  CASE WHEN events > 0 THEN (SELECT count(*) FROM d) END AS doors,
  CASE WHEN events > 0 THEN granted END AS granted, CASE WHEN events > 0 THEN denied END AS denied,
  CASE WHEN events > 0 THEN granted / events END AS success_rate, first_time, last_time,
  (SELECT person_id FROM p ORDER BY c DESC, person_id LIMIT 1) AS top_person,
  (SELECT door_id FROM d ORDER BY c DESC, door_id LIMIT 1) AS top_door,
  least(100.0, 100 * granted / events + 20) AS score,
  CASE WHEN granted / events > 0.9 THEN 'Low' WHEN granted / events > 0.7 THEN 'Medium' WHEN events > 0 THEN 'High' END AS risk_level
FROM t
