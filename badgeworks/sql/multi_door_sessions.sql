-- uses: ev
WITH g AS (SELECT person_id, "timestamp", event_id, door_id,
             CASE WHEN lag("timestamp") OVER w IS NULL
                    OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
           FROM ev WHERE person_id IS NOT NULL WINDOW w AS (PARTITION BY person_id ORDER BY "timestamp", event_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY person_id ORDER BY "timestamp", event_id ROWS UNBOUNDED PRECEDING) AS sn FROM g),
x AS (SELECT person_id, sn, count(*) AS events, count(DISTINCT door_id) AS doors FROM s GROUP BY 1, 2)
SELECT count(*) AS sessions, avg(doors) AS mean_doors, avg(events) AS mean_events FROM x WHERE doors > 1
