-- uses: ev
WITH g AS (SELECT event_id, door_id, person_id,
             (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY door_id ORDER BY "timestamp", event_id))) / 1e6 AS gap_seconds
           FROM ev WHERE access_result = 'Granted' AND door_id IS NOT NULL)
SELECT event_id, door_id, person_id, gap_seconds, 'medium' AS severity, 0.6 AS confidence FROM g WHERE gap_seconds < 30
