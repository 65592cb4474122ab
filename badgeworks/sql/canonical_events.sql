-- The cleaned, de-duplicated event table: earliest row per event_id, new ids for rows without one.
WITH base AS (
  SELECT * FROM access_events WHERE "timestamp" IS NOT NULL
), keyed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", ingested_at,
      person_id NULLS FIRST, door_id NULLS FIRST, badge_id NULLS FIRST, replace(access_result, 'Access ', '') NULLS FIRST,
      badge_status NULLS FIRST, door_held_open_time NULLS FIRST, entry_without_badge NULLS FIRST,
      device_status NULLS FIRST, source_file NULLS FIRST) AS rn
    FROM base WHERE event_id IS NOT NULL) t WHERE rn = 1
), unkeyed AS (
  SELECT * EXCLUDE (event_id),
    'gen-' || md5(concat_ws(',',
        coalesce(md5(strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f')), 'n'),
        coalesce(md5(person_id), 'n'), coalesce(md5(door_id), 'n'), coalesce(md5(badge_id), 'n'),
        coalesce(md5(access_result), 'n'), coalesce(md5(badge_status), 'n'),
        coalesce(md5(CAST(door_held_open_time AS VARCHAR)), 'n'),
        coalesce(md5(CAST(entry_without_badge AS VARCHAR)), 'n'), coalesce(md5(device_status), 'n'),
        coalesce(md5(raw_data), 'n'), coalesce(md5(source_file), 'n'),
        coalesce(md5(strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f')), 'n')))
      || '-' || CAST(row_number() OVER (PARTITION BY "timestamp", person_id, door_id, badge_id, access_result,
           badge_status, door_held_open_time, entry_without_badge, device_status, raw_data, source_file,
           ingested_at) AS VARCHAR) AS event_id
  FROM base WHERE event_id IS NULL
), both_ AS (
  SELECT * FROM keyed UNION ALL BY NAME SELECT * FROM unkeyed
)
SELECT event_id, "timestamp", person_id, door_id, badge_id,
       replace(access_result, 'Access ', '') AS access_result,
       coalesce(replace(access_result, 'Access ', '') IN ('Granted', 'Denied', 'Timeout', 'Error'), false) AS is_standard,
       badge_status, door_held_open_time, entry_without_badge, device_status, source_file, ingested_at
FROM both_
