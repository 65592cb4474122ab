-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS d, count(*) AS events FROM ev GROUP BY 1),
dn AS (SELECT dayname("timestamp") AS v, count(*) AS c FROM ev GROUP BY 1),
h AS (SELECT hour("timestamp") AS v, count(*) AS c FROM ev GROUP BY 1)
SELECT (SELECT avg(events) FROM d WHERE isodow(d) < 6) AS weekday_mean, (SELECT avg(events) FROM d WHERE isodow(d) >= 6) AS weekend_mean,
  ((SELECT coalesce(stddev_samp(c) / avg(c), 0.0) FROM dn) + (SELECT coalesce(stddev_samp(c) / avg(c), 0.0) FROM h)) / 2 AS strength
