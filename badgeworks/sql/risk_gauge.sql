-- uses: ev
WITH r AS (
  SELECT 'overall' AS scope, CAST(NULL AS DATE) AS event_date,
    100.0 * count(*) FILTER (WHERE access_result = 'Denied') / count(*) AS denied_pct,
    100.0 * count(*) FILTER (WHERE NOT hour("timestamp") BETWEEN 8 AND 18) / count(*) AS off_hours_pct,
    100.0 * count(*) FILTER (WHERE isodow("timestamp") >= 6) / count(*) AS weekend_pct FROM ev
  UNION ALL
  SELECT 'daily', CAST("timestamp" AS DATE), 100.0 * count(*) FILTER (WHERE access_result = 'Denied') / count(*),
    100.0 * count(*) FILTER (WHERE NOT hour("timestamp") BETWEEN 8 AND 18) / count(*),
    100.0 * count(*) FILTER (WHERE isodow("timestamp") >= 6) / count(*) FROM ev GROUP BY 2)
SELECT *, least(100.0, 2 * denied_pct + 0.5 * off_hours_pct + 0.3 * weekend_pct) AS risk FROM r
