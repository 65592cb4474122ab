-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS events FROM ev
           WHERE isodow("timestamp") >= 6 GROUP BY 1),
s AS (SELECT avg(events) m FROM d)
SELECT event_date, events, 'medium' AS severity, 0.75 AS confidence FROM d, s WHERE events > 3 * m AND events > 20
