-- uses: ev
WITH e AS (SELECT ev.*, d.facility_id FROM ev JOIN doors d USING (door_id) WHERE access_result = 'Granted' AND d.facility_id IS NOT NULL),
h AS (SELECT person_id, host_person_id AS host FROM people WHERE is_visitor AND trim(host_person_id) <> '' AND host_person_id <> person_id)
SELECT event_id, "timestamp", person_id, door_id, facility_id,
  CASE WHEN person_id IN (SELECT person_id FROM h) THEN 'host_absent' ELSE 'no_host' END AS reason
FROM e WHERE person_id IN (SELECT person_id FROM people WHERE is_visitor)
  AND NOT EXISTS (SELECT 1 FROM h JOIN e o ON o.person_id = h.host WHERE h.person_id = e.person_id
                  AND o.facility_id = e.facility_id AND CAST(o."timestamp" AS DATE) = CAST(e."timestamp" AS DATE))
