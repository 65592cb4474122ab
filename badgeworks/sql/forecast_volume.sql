-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS d, count(*) AS events FROM ev GROUP BY 1),
p AS (SELECT *, row_number() OVER (ORDER BY d) - 1 AS pos FROM d),
f AS (SELECT count(*) AS n, CASE WHEN var_pop(events) = 0 THEN 0.0 ELSE regr_slope(events, pos) END AS slope,
        CASE WHEN var_pop(events) = 0 THEN avg(events) ELSE regr_intercept(events, pos) END AS intercept,
        CASE WHEN var_pop(events) = 0 THEN 1.0 ELSE regr_r2(events, pos) END AS r2, max(d) AS last_date,
        avg(events) AS hist FROM p),
h AS (SELECT CAST(unnest(generate_series(1, 7)) AS INTEGER) AS horizon),
r AS (SELECT horizon, CAST(last_date + horizon AS DATE) AS forecast_date, intercept + slope * (n - 1 + horizon) AS predicted,
        r2, hist FROM h, f WHERE n >= 7)
SELECT horizon, forecast_date, predicted,
  CASE WHEN r2 > 0.7 THEN 'high' WHEN r2 > 0.4 THEN 'medium' ELSE 'low' END AS confidence,
  CASE WHEN avg(predicted) OVER () > 1.1 * hist THEN 'rising' WHEN avg(predicted) OVER () < 0.9 * hist THEN 'falling'
       ELSE 'stable' END AS direction
FROM r
