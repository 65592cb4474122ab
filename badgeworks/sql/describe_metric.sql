-- uses: ev
WITH v AS (
  SELECT 'person_events' AS metric, count(*) AS v FROM ev WHERE person_id IS NOT NULL GROUP BY person_id
  UNION ALL SELECT 'door_events', count(*) FROM ev WHERE door_id IS NOT NULL GROUP BY door_id
  UNION ALL SELECT 'daily_events', count(*) FROM ev GROUP BY CAST("timestamp" AS DATE))
SELECT metric, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS sd, CAST(min(v) AS DOUBLE) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75,
  CAST(max(v) AS DOUBLE) AS max
FROM v GROUP BY metric
