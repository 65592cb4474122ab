-- uses: ev
WITH d AS (SELECT person_id, CAST("timestamp" AS DATE) AS d, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY d DESC) AS rk FROM d),
p AS (SELECT person_id, sum(c) AS events, count(*) AS days, avg(c) FILTER (WHERE rk <= 3) AS recent_mean,
        avg(c) FILTER (WHERE rk > 3) AS earlier_mean FROM r GROUP BY 1)
SELECT person_id, recent_mean, earlier_mean, 'low' AS severity, 0.6 AS confidence FROM p
WHERE events >= 7 AND days > 3 AND abs(recent_mean - earlier_mean) > earlier_mean
