WITH t AS (SELECT * FROM access_events),
cells AS (
  SELECT 'event_id' AS column_name, event_id AS value FROM t
  UNION ALL SELECT 'timestamp', CASE WHEN epoch_us("timestamp") % 1000000 = 0 THEN strftime("timestamp", '%Y-%m-%d %H:%M:%S')
                                     ELSE strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f') END FROM t
  UNION ALL SELECT 'person_id', person_id FROM t UNION ALL SELECT 'door_id', door_id FROM t
  UNION ALL SELECT 'badge_id', badge_id FROM t UNION ALL SELECT 'access_result', access_result FROM t
  UNION ALL SELECT 'badge_status', badge_status FROM t
  UNION ALL SELECT 'entry_without_badge', CAST(entry_without_badge AS VARCHAR) FROM t
  UNION ALL SELECT 'device_status', device_status FROM t UNION ALL SELECT 'raw_data', raw_data FROM t
  UNION ALL SELECT 'source_file', source_file FROM t
  UNION ALL SELECT 'ingested_at', CASE WHEN epoch_us(ingested_at) % 1000000 = 0 THEN strftime(ingested_at, '%Y-%m-%d %H:%M:%S')
                                       ELSE strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f') END FROM t),
nulls AS (SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS nulls FROM cells GROUP BY 1
          UNION ALL SELECT 'door_held_open_time', count(*) FILTER (WHERE door_held_open_time IS NULL) FROM t),
counts AS (SELECT column_name, value, count(*) AS c FROM cells WHERE value IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, encode(value)) AS rk FROM counts),
tops AS (SELECT column_name, count(*) AS distinct_, list({'value': value, 'count': c} ORDER BY rk) FILTER (WHERE rk <= 10) AS top_values
         FROM ranked GROUP BY 1)
SELECT n.column_name, CASE WHEN n.column_name = 'door_held_open_time' THEN 'numeric' ELSE 'other' END AS kind, n.nulls,
  CASE WHEN n.column_name = 'door_held_open_time' THEN (SELECT avg(door_held_open_time) FROM t) END AS mean,
  CASE WHEN n.column_name = 'door_held_open_time' THEN (SELECT min(door_held_open_time) FROM t) END AS min,
  CASE WHEN n.column_name = 'door_held_open_time' THEN (SELECT max(door_held_open_time) FROM t) END AS max,
  CASE WHEN n.column_name <> 'door_held_open_time' THEN coalesce(tops.distinct_, 0) END AS "distinct",
  CASE WHEN n.column_name <> 'door_held_open_time' THEN coalesce(tops.top_values, []) END AS top_values
FROM nulls n LEFT JOIN tops USING (column_name)
