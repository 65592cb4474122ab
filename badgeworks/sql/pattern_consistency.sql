-- uses: ev
WITH n AS (SELECT person_id, count(*) AS events FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
h AS (SELECT person_id, hour("timestamp") AS v, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT person_id, door_id AS v, count(*) AS c FROM ev WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1, 2),
hh AS (SELECT person_id, -sum(c / t * log2(c / t + 1e-10)) AS e FROM (SELECT *, sum(c) OVER (PARTITION BY person_id) AS t FROM h) GROUP BY 1),
hd AS (SELECT person_id, -sum(c / t * log2(c / t + 1e-10)) AS e, count(*) AS k FROM (SELECT *, sum(c) OVER (PARTITION BY person_id) AS t FROM d) GROUP BY 1),
c AS (SELECT n.person_id, CASE WHEN events < 3 THEN 0.0 ELSE ((1 - hh.e / log2(24))
        + CASE WHEN coalesce(hd.k, 0) <= 1 THEN 1.0 ELSE 1 - hd.e / log2(hd.k) END) / 2 END AS consistency
      FROM n LEFT JOIN hh USING (person_id) LEFT JOIN hd USING (person_id))
SELECT person_id, consistency, avg(consistency) OVER () AS pop_mean, stddev_pop(consistency) OVER () AS pop_sd FROM c
