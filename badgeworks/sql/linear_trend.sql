-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS d, count(*) AS events, count(DISTINCT person_id) AS people,
             count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success FROM ev GROUP BY 1),
dp AS (SELECT *, row_number() OVER (ORDER BY d) - 1 AS pos FROM d),
h AS (SELECT hour("timestamp") AS h, count(*) AS events FROM ev GROUP BY 1),
hp AS (SELECT *, row_number() OVER (ORDER BY h) - 1 AS pos FROM h),
s AS (SELECT 'daily_events' AS series, CAST(events AS DOUBLE) AS y, CAST(pos AS DOUBLE) AS x FROM dp
      UNION ALL SELECT 'daily_people', people, pos FROM dp
      UNION ALL SELECT 'daily_success', success, pos FROM dp
      UNION ALL SELECT 'hourly_events', events, pos FROM hp),
f AS (SELECT series, count(*) AS points, regr_slope(y, x) AS s, regr_intercept(y, x) AS i, regr_r2(y, x) AS r,
        var_pop(y) AS vy, avg(y) AS my FROM s GROUP BY 1),
g AS (SELECT series, points,
        CASE WHEN points >= 2 THEN CASE WHEN vy = 0 THEN 0.0 ELSE s END END AS slope,
        CASE WHEN points >= 2 THEN CASE WHEN vy = 0 THEN my ELSE i END END AS intercept,
        CASE WHEN points >= 2 THEN CASE WHEN vy = 0 THEN 1.0 ELSE r END END AS r2 FROM f)
SELECT series, CAST(points AS BIGINT) AS points, slope, intercept, r2, abs(slope) < 0.1 AS stable,
  least(abs(slope) * r2, 1.0) AS strength FROM g
