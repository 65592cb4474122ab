-- uses: ev
WITH g AS (SELECT person_id, door_id, lag(door_id) OVER w AS prev_door,
             epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) AS gap
           FROM ev WHERE person_id IS NOT NULL WINDOW w AS (PARTITION BY person_id ORDER BY "timestamp", event_id)),
c AS (SELECT person_id,
        count(*) FILTER (WHERE door_id <> prev_door AND gap < 300000000) AS main,
        count(*) FILTER (WHERE door_id <> prev_door AND gap < 60000000) AS rapid FROM g GROUP BY 1)
SELECT 'main' AS preset, person_id, main AS changes, 'medium' AS severity, 0.8 AS confidence FROM c WHERE main > 3
UNION ALL
SELECT 'rapid_sequence', person_id, rapid, 'low', 0.5 FROM c WHERE rapid > 2
