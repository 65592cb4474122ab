-- uses: ev
WITH h AS (SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS events FROM ev GROUP BY 1),
r AS (SELECT min(hour_start) a, max(hour_start) b, sum(events) total FROM h),
spine AS (SELECT unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour_start FROM r),
dense AS (SELECT spine.hour_start, coalesce(h.events, 0) AS events FROM spine LEFT JOIN h USING (hour_start)),
s AS (SELECT avg(events) m, stddev_samp(events) sd, count(*) n FROM dense),
z AS (SELECT hour_start, events, abs(events - m) / sd AS z, m FROM dense, s, r WHERE sd > 0 AND n > 5 AND total > 10)
SELECT hour_start, events, z, CASE WHEN events > m THEN 'medium' ELSE 'low' END AS severity, least(0.95, z / 3) AS confidence
FROM z WHERE z > 2.5
