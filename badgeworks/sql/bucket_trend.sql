-- uses: ev
WITH w AS (SELECT * FROM ev WHERE "timestamp" >= TIMESTAMP '2024-03-31 00:00:00' AND "timestamp" < TIMESTAMP '2024-04-01 00:00:00'),
b AS (SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 7200000000) * 7200000000 AS BIGINT)) AS bucket_start, count(*) AS events,
        count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate FROM w GROUP BY 1),
p AS (SELECT *, row_number() OVER (ORDER BY bucket_start) - 1 AS pos FROM b),
s AS (SELECT CASE WHEN count(*) < 2 OR var_pop(events) = 0 THEN 0.0 ELSE regr_slope(events, pos) END AS slope FROM p)
SELECT bucket_start, events, success_rate,
  CASE WHEN slope > 0 THEN 'increasing' WHEN slope < 0 THEN 'decreasing' ELSE 'stable' END AS direction FROM p, s
