-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS events FROM ev GROUP BY 1),
s AS (SELECT avg(events) m, stddev_pop(events) sd, count(*) n FROM d),
z AS (SELECT event_date, events, abs(events - m) / sd AS z FROM d, s WHERE n > 2 AND sd > 0)
SELECT event_date, events, z, CASE WHEN z > 3 THEN 'high' ELSE 'medium' END AS severity, least(0.99, z / 4) AS confidence
FROM z WHERE z > 1.6448536269514722
