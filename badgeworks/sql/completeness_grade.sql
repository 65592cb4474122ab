WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE person_id IS NULL) AS person_id_nulls,
  count(*) FILTER (WHERE door_id IS NULL) AS door_id_nulls, count(*) FILTER (WHERE access_result IS NULL) AS access_result_nulls,
  count(*) FILTER (WHERE "timestamp" IS NULL) AS timestamp_nulls FROM access_events),
r AS (SELECT *, CASE WHEN n > 0 THEN (person_id_nulls + door_id_nulls + access_result_nulls + timestamp_nulls) / 4.0 / n END AS null_rate FROM t)
SELECT person_id_nulls, door_id_nulls, access_result_nulls, timestamp_nulls, null_rate,
  CASE WHEN null_rate IS NULL THEN 'poor' WHEN null_rate < 0.01 THEN 'excellent' WHEN null_rate < 0.05 THEN 'good'
       WHEN null_rate < 0.10 THEN 'fair' ELSE 'poor' END AS grade
FROM r
