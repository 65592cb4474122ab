-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS event_date,
             count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate FROM ev GROUP BY 1),
s AS (SELECT avg(success_rate) m, stddev_pop(success_rate) sd, count(*) n FROM d),
z AS (SELECT event_date, success_rate, abs(success_rate - m) / sd AS z FROM d, s WHERE n > 2 AND sd > 0)
SELECT event_date, success_rate, z, CASE WHEN success_rate < 0.5 THEN 'critical' ELSE 'high' END AS severity,
  least(0.99, z / 4) AS confidence
FROM z WHERE z > 1.6448536269514722 AND success_rate < 0.8
