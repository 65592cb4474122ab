-- uses: ev
WITH d AS (SELECT DISTINCT door_id AS n FROM ev WHERE door_id IS NOT NULL),
r AS (SELECT n, CASE
  WHEN regexp_matches(n, '[Ff]0*(\d+)([A-Z])') THEN regexp_replace(n, '[Ff]0*(\d+)([A-Z])', 'Floor \1 Wing \2', 'g')
  WHEN regexp_matches(n, 'gate\s*(\d+)') THEN regexp_replace(n, 'gate\s*(\d+)', 'Gate \1', 'g')
  WHEN regexp_matches(n, 'server\s*(\d+)') THEN regexp_replace(n, 'server\s*(\d+)', 'Server \1', 'g')
  WHEN regexp_matches(n, 'staircase\s*([A-Z])') THEN regexp_replace(n, 'staircase\s*([A-Z])', 'Staircase \1', 'g')
  ELSE n END AS rw FROM d),
w AS (SELECT n, rw, trim(regexp_replace(regexp_replace(regexp_replace(n, '[_-]', ' ', 'g'), '([A-Za-z])([0-9])', '\1 \2', 'g'),
                                        '\s+', ' ', 'g')) AS words FROM r)
SELECT n AS door_id, CASE WHEN rw = n THEN array_to_string(list_transform(string_split(words, ' '),
    lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), ' ') ELSE rw END AS display_name
FROM w
