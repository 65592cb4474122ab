-- uses: ev
WITH h AS (SELECT person_id, hour("timestamp") AS v, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT person_id, isodow("timestamp") AS v, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
hh AS (SELECT person_id, -sum(c / t * log2(c / t)) AS e FROM (SELECT *, sum(c) OVER (PARTITION BY person_id) AS t FROM h) GROUP BY 1),
hw AS (SELECT person_id, -sum(c / t * log2(c / t)) AS e FROM (SELECT *, sum(c) OVER (PARTITION BY person_id) AS t FROM w) GROUP BY 1)
SELECT person_id, hh.e / log2(24) AS hour_diversity, hw.e / log2(7) AS weekday_diversity,
  (hh.e / log2(24) + hw.e / log2(7)) / 2 AS diversity
FROM hh JOIN hw USING (person_id)
