-- uses: ev
WITH d AS (
  SELECT 'result' AS dimension, access_result AS value, access_result = 'Granted' AS g FROM ev
  UNION ALL SELECT 'day', dayname("timestamp"), access_result = 'Granted' FROM ev
  UNION ALL SELECT 'month', CAST(month("timestamp") AS VARCHAR), access_result = 'Granted' FROM ev),
g AS (SELECT dimension, value, count(*) AS events, count(*) FILTER (WHERE g) AS granted FROM d
      WHERE value IS NOT NULL GROUP BY 1, 2),
m AS (SELECT dimension, arg_min(value, (-events, value)) AS mode_value FROM g GROUP BY 1)
SELECT dimension, value, events, events / (SELECT count(*) FROM ev) AS share, granted / events AS success_rate,
  value = mode_value AS is_mode
FROM g JOIN m USING (dimension)
