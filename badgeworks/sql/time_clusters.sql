-- uses: ev
WITH b AS (SELECT time_bucket(INTERVAL 15 MINUTE, "timestamp") AS window_start, count(*) AS events FROM ev GROUP BY 1),
s AS (SELECT avg(events) m, stddev_samp(events) sd, count(*) n FROM b)
SELECT window_start, events, 'medium' AS severity, 0.75 AS confidence FROM b, s WHERE n > 10 AND events > m + 3 * sd
