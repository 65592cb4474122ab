-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS d, count(*) AS events FROM ev GROUP BY 1),
g AS (SELECT *, events / lag(events) OVER (ORDER BY d) - 1 AS pct FROM d)
SELECT avg(events) AS mean, min(events) AS min, max(events) AS max, stddev_samp(events) AS sd,
  stddev_samp(events) / avg(events) AS cv, avg(pct) AS growth_mean, stddev_samp(pct) AS growth_sd,
  max(pct) AS growth_max, min(pct) AS growth_min, count(*) FILTER (WHERE pct > 0) AS up_days,
  count(*) FILTER (WHERE pct < 0) AS down_days
FROM g
