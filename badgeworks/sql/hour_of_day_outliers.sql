-- uses: ev
WITH h AS (SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS events FROM ev GROUP BY 1),
s AS (SELECT avg(events) m, stddev_samp(events) sd FROM h),
z AS (SELECT hour, events, abs(events - m) / sd AS z FROM h, s WHERE sd > 0)
SELECT hour, events, z, CASE WHEN z > 3 THEN 'high' ELSE 'medium' END AS severity FROM z WHERE z > 2.5
