WITH t AS (SELECT session_id, json_extract_string(metadata, '$.function') AS function, duration FROM perf_metrics
           WHERE session_id IS NOT NULL AND duration IS NOT NULL AND json_valid(metadata)),
g AS (SELECT session_id, function, count(*) AS calls, sum(duration) AS total, avg(duration) AS mean, min(duration) AS min,
        max(duration) AS max FROM t WHERE function IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN sum(total) OVER (PARTITION BY session_id) <> 0 THEN 100 * total / sum(total) OVER (PARTITION BY session_id)
  ELSE 0.0 END AS percentage FROM g
