-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS d, count(*) AS events FROM ev GROUP BY 1),
p AS (SELECT *, row_number() OVER (ORDER BY d) - 1 AS pos, count(*) OVER () AS n,
        events - 2 * lag(events, 1) OVER (ORDER BY d) + lag(events, 2) OVER (ORDER BY d) AS d2 FROM d),
a AS (SELECT count(*) AS points, sum(events) FILTER (WHERE pos < 7) AS f7, sum(events) FILTER (WHERE pos >= n - 7) AS l7,
        sum(events) FILTER (WHERE pos < 30) AS f30, sum(events) FILTER (WHERE pos >= n - 30) AS l30, avg(d2) AS acc FROM p)
SELECT CAST(points AS BIGINT) AS points, CASE WHEN points >= 14 THEN l7 / f7 - 1 ELSE 0.0 END AS week_growth,
  CASE WHEN points >= 60 THEN l30 / f30 - 1 ELSE 0.0 END AS month_growth,
  CASE WHEN points >= 30 THEN pow(l7 / f7, 365.25 / points) - 1 ELSE 0.0 END AS annualized,
  CASE WHEN points >= 3 THEN acc ELSE 0.0 END AS acceleration
FROM a
