-- uses: ev
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY door_id) AS rn FROM doors WHERE door_id IS NOT NULL) WHERE rn = 1)
SELECT e.event_id, e."timestamp", e.person_id, e.door_id, e.access_result, e.badge_status, d.door_name, d.facility_id,
  d.door_type, d.is_critical, d.required_clearance, d.layer
FROM ev e LEFT JOIN d ON e.door_id = d.door_id
