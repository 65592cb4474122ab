-- uses: ev
WITH e AS (SELECT * FROM ev WHERE access_result = 'Granted' AND person_id IS NOT NULL AND door_id IS NOT NULL),
c AS (SELECT a.person_id AS person_a, b.person_id AS person_b, a.door_id, least(a."timestamp", b."timestamp") AS t
      FROM e a JOIN e b ON a.door_id = b.door_id AND a.person_id < b.person_id
        AND b."timestamp" > a."timestamp" - INTERVAL 30 SECOND AND b."timestamp" < a."timestamp" + INTERVAL 30 SECOND)
SELECT person_a, person_b, count(*) AS contacts, count(DISTINCT door_id) AS doors, count(DISTINCT CAST(t AS DATE)) AS dates,
  min(t) AS first_time, max(t) AS last_time
FROM c GROUP BY person_a, person_b
