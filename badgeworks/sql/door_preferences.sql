-- uses: ev
WITH c AS (SELECT person_id, door_id, count(*) AS c FROM ev WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, c / sum(c) OVER (PARTITION BY person_id) AS p FROM c)
SELECT person_id, map_from_entries(list((door_id, c))) AS door_counts, list(door_id ORDER BY c DESC, door_id)[1:3] AS top_doors,
  max(p) AS top_share, -sum(p * log2(p)) AS entropy, sum(p * p) AS herfindahl
FROM p GROUP BY 1
