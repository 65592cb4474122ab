WITH t AS (SELECT count(*) AS r, sum((event_id IS NULL)::INT + ("timestamp" IS NULL)::INT + (person_id IS NULL)::INT
             + (door_id IS NULL)::INT + (badge_id IS NULL)::INT + (access_result IS NULL)::INT + (badge_status IS NULL)::INT
             + (door_held_open_time IS NULL)::INT + (entry_without_badge IS NULL)::INT + (device_status IS NULL)::INT
             + (raw_data IS NULL)::INT + (source_file IS NULL)::INT + (ingested_at IS NULL)::INT) AS m FROM access_events),
d AS (SELECT count(*) AS dr FROM (SELECT DISTINCT * FROM access_events))
SELECT r AS rows, 13 AS columns, coalesce(m, 0) AS missing_cells, r - dr AS repeated_rows,
  CASE WHEN r > 0 THEN greatest(0.0, 100 - 100.0 * m / (r * 13) - 10.0 * (r - dr) / r) END AS cells_score,
  CASE WHEN r > 0 THEN greatest(0.0, 100 - 100.0 * (m + r - dr) / r) END AS rows_score,
  CASE WHEN r > 0 THEN greatest(0.0, 100 - 100.0 * m / r - 10.0 * (r - dr) / r) END AS mixed_score
FROM t, d
