-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS events FROM ev
           WHERE NOT hour("timestamp") BETWEEN 8 AND 18 GROUP BY 1),
s AS (SELECT avg(events) m, stddev_samp(events) sd FROM d)
SELECT event_date, events, 'high' AS severity, 0.85 AS confidence FROM d, s WHERE events > m + 2 * sd AND events > 10
