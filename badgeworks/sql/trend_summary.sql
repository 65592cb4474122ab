-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS d, count(*) AS events, count(DISTINCT person_id) AS people,
             count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success FROM ev GROUP BY 1),
dp AS (SELECT *, row_number() OVER (ORDER BY d) - 1 AS pos FROM d),
s AS (SELECT 'e' AS k, CAST(events AS DOUBLE) AS y, CAST(pos AS DOUBLE) AS x FROM dp UNION ALL SELECT 'p', people, pos FROM dp
      UNION ALL SELECT 's', success, pos FROM dp),
f AS (SELECT k, count(*) AS n, CASE WHEN var_pop(y) = 0 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
        CASE WHEN var_pop(y) = 0 THEN 1.0 ELSE regr_r2(y, x) END AS r2 FROM s GROUP BY 1),
t AS (SELECT count(*) AS rows, count(*) FILTER (WHERE access_result = 'Granted') AS g, count(DISTINCT person_id) AS people,
        CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 86400000000) AS BIGINT) AS span FROM ev)
SELECT rows / greatest(span, 1) AS events_per_day, rows / people AS events_per_person, g / rows AS success_rate,
  (SELECT arg_max(success, d) FROM d) AS last_day_success, (SELECT stddev_samp(success) FROM d) AS daily_success_sd,
  (SELECT avg(least(abs(slope) * r2, 1.0)) FROM f WHERE n >= 2) AS mean_strength
FROM t
