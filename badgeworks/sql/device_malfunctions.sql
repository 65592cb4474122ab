-- uses: ev
SELECT door_id, count(*) AS issues, list_sort(list_distinct(list(device_status))) AS statuses,
  'medium' AS severity, 0.8 AS confidence
FROM ev WHERE device_status IS DISTINCT FROM 'normal' AND door_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 3
