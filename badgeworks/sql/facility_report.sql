-- uses: ev
WITH d AS (SELECT d.door_id, f.facility_id FROM doors d LEFT JOIN facilities f USING (facility_id)),
e AS (SELECT ev.*, d.facility_id FROM ev LEFT JOIN d USING (door_id)),
f AS (SELECT facility_id, facility_name, operating_hours FROM facilities UNION ALL SELECT NULL, NULL, NULL),
t AS (SELECT e.*, json_extract_string(f.operating_hours, '$.' || lower(strftime(e."timestamp", '%a'))) AS today
      FROM e LEFT JOIN f ON e.facility_id = f.facility_id)
SELECT f.facility_id, f.facility_name,
  (SELECT count(*) FROM d WHERE d.facility_id IS NOT DISTINCT FROM f.facility_id) AS doors,
  count(t.event_id) AS events, count(DISTINCT t.person_id) AS people,
  count(*) FILTER (WHERE t.access_result = 'Granted') AS granted, count(*) FILTER (WHERE t.access_result = 'Denied') AS denied,
  count(*) FILTER (WHERE t.access_result = 'Granted') / nullif(count(t.event_id), 0) AS success_rate,
  CASE WHEN f.operating_hours IS NOT NULL THEN count(t.event_id) FILTER (WHERE NOT coalesce(
    strftime(t."timestamp", '%H:%M') >= today[1:5] AND strftime(t."timestamp", '%H:%M') < today[7:11], false)) END AS outside_hours
FROM f LEFT JOIN t ON t.facility_id IS NOT DISTINCT FROM f.facility_id
GROUP BY f.facility_id, f.facility_name, f.operating_hours
