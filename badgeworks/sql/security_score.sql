-- uses: ev
WITH r AS (SELECT count(*) AS n,
    count(*) FILTER (WHERE access_result = 'Denied') / count(*) AS denied_rate,
    count(*) FILTER (WHERE badge_status IS DISTINCT FROM 'Valid') / count(*) AS bad_badge_rate,
    count(*) FILTER (WHERE hour("timestamp") < 6 OR hour("timestamp") > 22) / count(*) AS night_rate,
    count(*) FILTER (WHERE isodow("timestamp") >= 6) / count(*) AS weekend_rate FROM ev)
SELECT CAST(CASE WHEN n = 0 THEN 0 ELSE floor(greatest(0, least(100, 100 - 30 * denied_rate - 25 * bad_badge_rate
         - 15 * night_rate - 10 * weekend_rate))) END AS INTEGER) AS score,
  denied_rate, bad_badge_rate, night_rate, weekend_rate
FROM r
