-- uses: ev
WITH r AS (
  SELECT 'overall' AS scope, CAST(NULL AS DATE) AS event_date,
    100.0 * count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success,
    100.0 * count(*) FILTER (WHERE hour("timestamp") BETWEEN 8 AND 18) / count(*) AS business_hours,
    100.0 * count(*) FILTER (WHERE badge_status = 'Valid') / count(*) AS valid_badge FROM ev
  UNION ALL
  SELECT 'daily', CAST("timestamp" AS DATE), 100.0 * count(*) FILTER (WHERE access_result = 'Granted') / count(*),
    100.0 * count(*) FILTER (WHERE hour("timestamp") BETWEEN 8 AND 18) / count(*),
    100.0 * count(*) FILTER (WHERE badge_status = 'Valid') / count(*) FROM ev GROUP BY 2),
l AS (SELECT scope, event_date, 'success' AS metric, success AS pct FROM r
      UNION ALL SELECT scope, event_date, 'business_hours', business_hours FROM r
      UNION ALL SELECT scope, event_date, 'valid_badge', valid_badge FROM r)
SELECT *, CASE WHEN pct >= 90 THEN 'good' WHEN pct >= 80 THEN 'fair' ELSE 'poor' END AS band FROM l
