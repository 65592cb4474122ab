-- uses: ev
WITH d AS (SELECT * FROM ev WHERE access_result = 'Denied' AND person_id IS NOT NULL),
h AS (SELECT person_id, CAST(hour("timestamp") AS INTEGER) AS h, count(*) AS c FROM d GROUP BY 1, 2),
dd AS (SELECT person_id, door_id, count(*) AS c FROM d GROUP BY 1, 2),
hm AS (SELECT person_id, sum(c) AS denials, map_from_entries(list((h, c))) AS by_hour FROM h GROUP BY 1),
dm AS (SELECT person_id, map_from_entries(list((door_id, c)) FILTER (WHERE door_id IS NOT NULL)) AS by_door,
         count(*) = 1 AND count(door_id) = 1 AS single_door FROM dd GROUP BY 1)
SELECT person_id, CAST(denials AS BIGINT) AS denials, by_hour, coalesce(by_door, MAP {}) AS by_door, single_door
FROM hm JOIN dm USING (person_id)
