SELECT person_id, name,
  CASE WHEN person_id IS NULL OR trim(person_id) = '' THEN 'blank_id'
       WHEN clearance_level IS NOT NULL AND NOT clearance_level BETWEEN 1 AND 10 THEN 'clearance_range'
       WHEN risk_score IS NOT NULL AND NOT risk_score BETWEEN 0 AND 1 THEN 'risk_range'
       WHEN is_visitor AND (host_person_id IS NULL OR trim(host_person_id) = '') THEN 'visitor_without_host' END AS violation
FROM people
