-- uses: ev
WITH d AS (SELECT DISTINCT door_id, lower(door_id) AS l FROM ev WHERE door_id IS NOT NULL),
r AS (SELECT door_id, CASE
  WHEN regexp_matches(l, 'server|data center|data room') THEN 9
  WHEN regexp_matches(l, 'security.*(camera|room|office)') THEN 8
  WHEN regexp_matches(l, 'telecom.*room|network.*room|comms?.*room') THEN 7
  WHEN regexp_matches(l, 'corner.*office|executive|admin') THEN 6
  WHEN regexp_matches(l, 'office(\s+|$)') THEN 5
  WHEN regexp_matches(l, 'gate.*\d+.*(entry|exit)') THEN 4
  WHEN regexp_matches(l, 'gate.*\d+') THEN 4
  WHEN regexp_matches(l, 'staircase|stairs|stairwell') THEN 3
  WHEN regexp_matches(l, 'elevator|lift') THEN 3
  WHEN regexp_matches(l, 'exit|egress') THEN 4
  WHEN regexp_matches(l, 'entry|entrance') THEN 4
  WHEN regexp_matches(l, 'emergency|fire') THEN 6 END AS lv FROM d)
SELECT door_id, CAST(coalesce(lv, 5) AS INTEGER) AS security_level, lv IS NOT NULL AS level_matched FROM r
