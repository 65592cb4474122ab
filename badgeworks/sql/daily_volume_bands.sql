-- uses: ev
WITH d AS (SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS events FROM ev GROUP BY 1),
s AS (SELECT avg(events) m, stddev_samp(events) sd, count(*) n FROM d),
p AS (SELECT * FROM (VALUES ('trend', 2, 2.5), ('chart', 4, 2.0)) AS t(preset, dates, k))
SELECT preset, event_date, events, abs(events - m) / sd AS z, CASE WHEN events > m THEN 'high' ELSE 'low' END AS direction,
       CAST(m - k * sd AS DOUBLE) AS lower_band, CAST(m + k * sd AS DOUBLE) AS upper_band
FROM d, s, p WHERE sd > 0 AND n >= dates AND abs(events - m) > k * sd
