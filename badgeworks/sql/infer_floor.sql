-- uses: ev
WITH d AS (SELECT DISTINCT door_id AS n FROM ev WHERE door_id IS NOT NULL),
c AS (SELECT n,
  TRY_CAST(nullif(regexp_extract(n, '[Ff]0*([0-9]+)[A-Z]', 1), '') AS INTEGER) AS c1,
  TRY_CAST(nullif(substr(regexp_extract(n, '[Ff]([0-9]{2,3})[A-Z]', 1), 1, 1), '') AS INTEGER) AS c2,
  TRY_CAST(nullif(regexp_extract(n, '^[Ff]0*([0-9]+)', 1), '') AS INTEGER) AS c3,
  TRY_CAST(nullif(regexp_extract(n, '[Ff]0*([0-9]+)', 1), '') AS INTEGER) AS c4,
  TRY_CAST(nullif(regexp_extract(n, '[Ll]([0-9]+)', 1), '') AS INTEGER) AS c5,
  TRY_CAST(nullif(regexp_extract(n, '([0-9]+)[Ff]', 1), '') AS INTEGER) AS c6,
  TRY_CAST(nullif(regexp_extract(n, '[Ff]loor.*?([0-9]+)', 1), '') AS INTEGER) AS c7,
  TRY_CAST(nullif(regexp_extract(n, '^([0-9]+)_', 1), '') AS INTEGER) AS c8 FROM d),
f AS (SELECT n, coalesce(CASE WHEN c1 BETWEEN 1 AND 99 THEN c1 END, CASE WHEN c2 BETWEEN 1 AND 99 THEN c2 END,
  CASE WHEN c3 BETWEEN 1 AND 99 THEN c3 END, CASE WHEN c4 BETWEEN 1 AND 99 THEN c4 END,
  CASE WHEN c5 BETWEEN 1 AND 99 THEN c5 END, CASE WHEN c6 BETWEEN 1 AND 99 THEN c6 END,
  CASE WHEN c7 BETWEEN 1 AND 99 THEN c7 END, CASE WHEN c8 BETWEEN 1 AND 99 THEN c8 END) AS found FROM c)
SELECT n AS door_id, CAST(coalesce(found, 1) AS INTEGER) AS floor, found IS NOT NULL AS floor_matched FROM f
