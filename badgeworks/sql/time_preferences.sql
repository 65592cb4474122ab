-- uses: ev
WITH h AS (SELECT person_id, CAST(hour("timestamp") AS INTEGER) AS v, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
dn AS (SELECT person_id, dayname("timestamp") AS v, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
hm AS (SELECT person_id, list(v ORDER BY v) FILTER (WHERE c = mx) AS modal_hours,
         list(v ORDER BY c DESC, v)[1:3] AS top_hours FROM (SELECT *, max(c) OVER (PARTITION BY person_id) AS mx FROM h) GROUP BY 1),
dm AS (SELECT person_id, list(v ORDER BY v) FILTER (WHERE c = mx) AS modal_days,
         list(v ORDER BY c DESC, v)[1:2] AS top_days FROM (SELECT *, max(c) OVER (PARTITION BY person_id) AS mx FROM dn) GROUP BY 1),
sd AS (SELECT person_id, stddev_samp(hour("timestamp")) AS hour_sd FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
d AS (SELECT person_id, CAST("timestamp" AS DATE) AS d, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
cv AS (SELECT person_id, count(*) AS days, stddev_samp(c) / avg(c) AS cv FROM d GROUP BY 1)
SELECT person_id, modal_hours, modal_days, top_hours, top_days, hour_sd,
  CASE WHEN days >= 2 THEN 1 / (1 + cv) ELSE 0.0 END AS regularity
FROM hm JOIN dm USING (person_id) JOIN sd USING (person_id) JOIN cv USING (person_id)
