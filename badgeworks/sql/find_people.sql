SELECT person_id, name, department, clearance_level, is_visitor, created_at FROM people
WHERE department = 'Engineering' ORDER BY person_id NULLS LAST, name NULLS LAST, created_at NULLS LAST LIMIT 50 OFFSET 100
