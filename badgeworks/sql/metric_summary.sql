WITH r AS (SELECT metric_type, value, row_number() OVER (PARTITION BY metric_type ORDER BY value) - 1 AS i,
             count(*) OVER (PARTITION BY metric_type) AS n FROM perf_metrics)
SELECT metric_type, count(*) AS count, avg(value) AS mean, min(value) AS min, max(value) AS max,
  max(value) FILTER (WHERE i = least(floor(n * 0.95), n - 1)) AS p95,
  max(value) FILTER (WHERE i = least(floor(n * 0.99), n - 1)) AS p99
FROM r GROUP BY 1
