-- uses: ev
WITH c AS (SELECT 'person' AS kind, count(*) AS x FROM ev WHERE person_id IS NOT NULL GROUP BY person_id
           UNION ALL SELECT 'door', count(*) FROM ev WHERE door_id IS NOT NULL GROUP BY door_id),
r AS (SELECT kind, x, row_number() OVER (PARTITION BY kind ORDER BY x) AS i,
        row_number() OVER (PARTITION BY kind ORDER BY x DESC) AS j, count(*) OVER (PARTITION BY kind) AS n FROM c)
SELECT kind, CAST(max(n) AS BIGINT) AS entities, 2 * sum(i * x) / (max(n) * sum(x)) - (max(n) + 1) / max(n) AS gini,
  sum(x) FILTER (WHERE j <= greatest(1, n // 10)) / sum(x) AS top_share
FROM r GROUP BY kind
