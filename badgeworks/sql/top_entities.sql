-- uses: ev
WITH p AS (SELECT 'person' AS kind, person_id AS id, count(*) AS events FROM ev WHERE person_id IS NOT NULL GROUP BY 2),
d AS (SELECT 'door' AS kind, door_id AS id, count(*) AS events FROM ev WHERE door_id IS NOT NULL GROUP BY 2),
r AS (SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY events DESC, id) AS INTEGER) AS rank, id, events
      FROM (SELECT * FROM p UNION ALL SELECT * FROM d))
SELECT * FROM r WHERE rank <= 10
