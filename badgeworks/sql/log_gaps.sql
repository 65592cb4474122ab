-- uses: ev
WITH t AS (SELECT DISTINCT "timestamp" AS ts FROM ev),
g AS (SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours, 'low' AS severity, 0.6 AS confidence
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 6 * 3600000000
