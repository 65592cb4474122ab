-- uses: ev
WITH g AS (SELECT person_id, "timestamp", event_id, door_id,
             CASE WHEN lag("timestamp") OVER w IS NULL
                    OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
           FROM ev WHERE person_id IS NOT NULL WINDOW w AS (PARTITION BY person_id ORDER BY "timestamp", event_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY person_id ORDER BY "timestamp", event_id ROWS UNBOUNDED PRECEDING) AS sn FROM g),
x AS (SELECT person_id, sn, count(*) AS n,
        coalesce(list(door_id ORDER BY "timestamp", event_id) FILTER (WHERE door_id IS NOT NULL), []) AS path FROM s GROUP BY 1, 2),
p AS (SELECT path, count(*) AS sessions FROM x WHERE n >= 2 GROUP BY 1),
t AS (SELECT count(*) AS distinct_paths, sum(sessions) AS total FROM p)
SELECT CAST(rank AS INTEGER) AS rank, path, sessions, distinct_paths, distinct_paths / total AS diversity FROM (
  SELECT path, sessions, row_number() OVER (ORDER BY sessions DESC, array_to_string(path, '>')) AS rank FROM p), t
WHERE rank <= 10
