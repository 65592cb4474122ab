-- uses: ev
WITH iss AS (SELECT * FROM ev WHERE device_status IS DISTINCT FROM 'normal')
SELECT 'status' AS grouping, device_status, CAST(NULL AS VARCHAR) AS door_id, count(*) AS events,
  CAST(NULL AS VARCHAR[]) AS statuses, CAST(NULL AS DOUBLE) AS rate
FROM iss GROUP BY device_status
UNION ALL
SELECT 'door', NULL, door_id, count(*), list_sort(list_distinct(list(device_status))), NULL
FROM iss WHERE door_id IS NOT NULL GROUP BY door_id
UNION ALL
SELECT 'total', NULL, NULL, (SELECT count(*) FROM iss), NULL, (SELECT count(*) FROM iss) / count(*) FROM ev
