-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS events FROM ev GROUP BY 1),
r AS (SELECT *, CASE WHEN count(*) OVER w7 = 7 THEN avg(events) OVER w7 END AS ma7,
        CASE WHEN count(*) OVER w30 = 30 THEN avg(events) OVER w30 END AS ma30,
        events / lag(events) OVER o - 1 AS pct_change
      FROM d WINDOW o AS (ORDER BY event_date), w7 AS (ORDER BY event_date ROWS 6 PRECEDING),
                    w30 AS (ORDER BY event_date ROWS 29 PRECEDING))
SELECT event_date, events, ma7, ma30, pct_change, ma7 / lag(ma7, 7) OVER (ORDER BY event_date) - 1 AS ma7_change FROM r
