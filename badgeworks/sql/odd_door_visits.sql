-- uses: ev
WITH e AS (SELECT event_id, "timestamp", person_id, door_id FROM ev
           WHERE access_result = 'Granted' AND person_id IS NOT NULL AND door_id IS NOT NULL),
m AS (SELECT DISTINCT person_id, lower(trim(department)) AS team FROM people WHERE trim(department) <> ''),
c AS (SELECT a.person_id, b.person_id AS other FROM m a JOIN m b USING (team) UNION SELECT person_id, person_id FROM e),
f AS (SELECT door_id, person_id, min("timestamp") AS t FROM e GROUP BY ALL),
r AS (SELECT f.door_id, c.person_id, min(f.t) AS t FROM f JOIN c ON c.other = f.person_id GROUP BY ALL)
SELECT e.* FROM e JOIN r ON e.door_id = r.door_id AND e.person_id = r.person_id
WHERE e."timestamp" >= TIMESTAMP '2024-02-01' AND e."timestamp" <= r.t
