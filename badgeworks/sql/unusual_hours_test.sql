-- uses: ev
WITH hrs AS (SELECT unnest(generate_series(0, 23)) AS h),
a AS (SELECT hour("timestamp") AS h, count(*) AS c FROM ev GROUP BY 1),
fa AS (SELECT hrs.h, sum(coalesce(a.c, 0)) OVER (ORDER BY hrs.h) AS ca, sum(coalesce(a.c, 0)) OVER () AS m
       FROM hrs LEFT JOIN a USING (h)),
p AS (SELECT person_id, hour("timestamp") AS h, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT person_id, sum(c) AS n FROM p GROUP BY 1 HAVING sum(c) >= 5),
g AS (SELECT n.person_id, n.n, hrs.h, coalesce(p.c, 0) AS c FROM n CROSS JOIN hrs LEFT JOIN p ON p.person_id = n.person_id AND p.h = hrs.h),
cum AS (SELECT person_id, n, h, sum(c) OVER (PARTITION BY person_id ORDER BY h) AS cp FROM g),
d AS (SELECT person_id, n, max(abs(cp / n - ca / m)) AS d_stat, any_value(m) AS m FROM cum JOIN fa USING (h) GROUP BY 1, 2),
l AS (SELECT *, d_stat * sqrt(n * m / (n + m)) AS lam FROM d),
pv AS (SELECT person_id, n, d_stat, CASE WHEN lam < 0.2 THEN 1.0 ELSE greatest(0.0, least(1.0,
         (SELECT sum(CASE WHEN j % 2 = 1 THEN 2.0 ELSE -2.0 END * exp(-2.0 * j * j * lam * lam)) FROM generate_series(1, 100) t(j))))
         END AS p_value FROM l)
SELECT person_id, CAST(n AS BIGINT) AS events, d_stat, p_value, p_value < 0.05 AS unusual FROM pv
