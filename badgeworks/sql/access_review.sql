-- uses: ev
WITH p AS (SELECT person_id, max(clearance_level) AS clearance_level, max(last_active) AS last_active
           FROM people WHERE person_id IS NOT NULL GROUP BY person_id),
e AS (SELECT ev.person_id, count(*) AS events, max("timestamp") AS last_event,
        count(DISTINCT d.door_id) FILTER (WHERE access_result = 'Granted') AS critical_doors
      FROM ev LEFT JOIN (SELECT door_id FROM doors WHERE is_critical) d USING (door_id) WHERE person_id IS NOT NULL GROUP BY ev.person_id),
b AS (SELECT coalesce(p.person_id, e.person_id) AS person_id, p.person_id IS NOT NULL AS registered, clearance_level,
        coalesce(events, 0) AS events, greatest(last_event, last_active) AS last_seen, coalesce(critical_doors, 0) AS critical_doors
      FROM p FULL JOIN e ON p.person_id = e.person_id)
SELECT *, CASE WHEN NOT registered THEN 'unregistered' WHEN last_seen IS NULL THEN 'never_seen'
  WHEN last_seen < (SELECT max("timestamp") FROM ev) - INTERVAL 30 DAY THEN 'dormant' ELSE 'active' END AS status
FROM b
