SELECT name, metric_type, "timestamp", duration,
  CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.query') END AS query
FROM perf_metrics WHERE duration IS NOT NULL AND duration > 1.0 ORDER BY duration DESC, "timestamp", name LIMIT 20
