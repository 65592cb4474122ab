-- uses: ev
SELECT person_id, count(*) AS denials, list_sort(list_distinct(list(door_id))) AS doors,
  CASE WHEN count(*) >= 10 THEN 'critical' ELSE 'high' END AS severity, 0.95 AS confidence
FROM ev WHERE access_result = 'Denied' AND person_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
