-- uses: ev
WITH d AS (SELECT DISTINCT door_id, lower(door_id) AS l FROM ev WHERE door_id IS NOT NULL),
r AS (SELECT door_id, regexp_matches(l, 'entry|entrance|in\b|gate.*entry') AS is_entry,
        regexp_matches(l, 'exit|egress|out\b|gate.*exit') AS ex, regexp_matches(l, 'elevator|lift|elev') AS is_elevator,
        regexp_matches(l, 'staircase|stairs|stairwell') AS is_stairwell,
        regexp_matches(l, 'fire.*(exit|escape)|emergency.*exit') AS is_fire_escape FROM d)
SELECT door_id, is_entry, ex OR is_fire_escape AS is_exit, is_elevator, is_stairwell, is_fire_escape FROM r
