WITH c AS (SELECT person_id, name, regexp_replace(replace(replace(coalesce(name, ''), chr(0), ''), chr(65279), ''),
                                                  '^\s+|\s+$', '', 'g') AS t FROM people)
SELECT person_id, name, CASE WHEN length(t) > 100 THEN substr(t, 1, 97) || '...' ELSE t END AS clean_name,
  regexp_matches(CASE WHEN length(t) > 100 THEN substr(t, 1, 97) || '...' ELSE t END, '[\x{3040}-\x{30FF}\x{4E00}-\x{9FAF}]') AS has_japanese
FROM c
