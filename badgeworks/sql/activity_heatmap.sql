-- uses: ev
WITH days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
                                    (5, 'Saturday'), (6, 'Sunday')) t(wd, name)),
hrs AS (SELECT CAST(unnest(generate_series(0, 23)) AS INTEGER) AS hour),
c AS (SELECT isodow("timestamp") - 1 AS wd, hour("timestamp") AS hour, count(*) AS events FROM ev GROUP BY 1, 2),
grid AS (SELECT days.wd, days.name, hrs.hour, coalesce(c.events, 0) AS events
         FROM days CROSS JOIN hrs LEFT JOIN c ON c.wd = days.wd AND c.hour = hrs.hour)
SELECT 'weekday' AS grid, name AS row_label, hour, CAST(events AS BIGINT) AS events FROM grid
UNION ALL
SELECT 'daytype', CASE WHEN wd >= 5 THEN 'Weekend' ELSE 'Weekday' END, hour, CAST(sum(events) AS BIGINT)
FROM grid GROUP BY 2, 3
