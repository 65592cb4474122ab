-- uses: ev
WITH r AS (
  SELECT 'access_events' AS table_name, "timestamp" AS t, 90 AS kept FROM ev
  UNION ALL SELECT 'perf_metrics', "timestamp", 30 FROM perf_metrics
  UNION ALL SELECT 'security_audit', "timestamp", 30 FROM security_audit
  UNION ALL SELECT 'web_requests', "timestamp", 30 FROM web_requests)
SELECT table_name, CAST(t AS DATE) AS event_date,
  CASE WHEN t < TIMESTAMP '2024-04-10' - to_days(kept) THEN 'archive' ELSE 'live' END AS location, count(*) AS "rows"
FROM r GROUP BY ALL
