SELECT source_file, 1 AS files, count(*) AS rows, count(DISTINCT person_id) AS people, count(DISTINCT door_id) AS doors,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM access_events GROUP BY source_file
UNION ALL
SELECT NULL, count(DISTINCT source_file), count(*), count(DISTINCT person_id), count(DISTINCT door_id),
  min("timestamp"), max("timestamp") FROM access_events
