-- uses: ev
WITH c AS (SELECT CAST("timestamp" AS DATE) AS d, hour("timestamp") AS h, count(*) AS c FROM ev GROUP BY 1, 2),
dates AS (SELECT DISTINCT d FROM c), hrs AS (SELECT DISTINCT h FROM c),
grid AS (SELECT dates.d, hrs.h, coalesce(c.c, 0) AS c FROM dates CROSS JOIN hrs LEFT JOIN c ON c.d = dates.d AND c.h = hrs.h),
cv AS (SELECT h, coalesce(stddev_samp(c) / nullif(avg(c), 0), 0.0) AS cv FROM grid GROUP BY 1),
pk AS (SELECT d, arg_min(h, (-c, h)) AS peak FROM c GROUP BY 1),
m AS (SELECT arg_min(peak, (-k, peak)) AS modal_peak, max(k) AS k, sum(k) AS n FROM (SELECT peak, count(*) AS k FROM pk GROUP BY 1))
SELECT greatest(0.0, 1 - (SELECT avg(coalesce(cv, 0.0)) FROM cv) / 2) AS consistency, CAST(modal_peak AS INTEGER) AS modal_peak,
  k / n AS peak_share FROM m
