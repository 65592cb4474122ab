-- uses: ev
WITH h AS (SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS events FROM ev GROUP BY 1),
s AS (SELECT avg(events) + 2 * stddev_samp(events) AS bound, count(*) n FROM h)
SELECT hour_start, events, CASE WHEN events > 1.5 * bound THEN 'high' ELSE 'medium' END AS severity
FROM h, s WHERE n >= 3 AND events > bound
