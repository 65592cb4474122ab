-- uses: ev
WITH h AS (SELECT door_id, hour("timestamp") h, count(*) c FROM ev WHERE door_id IS NOT NULL GROUP BY 1, 2),
mh AS (SELECT door_id, arg_min(h, (-c, h)) AS peak_hour FROM h GROUP BY 1),
d AS (SELECT door_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
        count(*) FILTER (WHERE access_result = 'Denied') AS denied, count(DISTINCT person_id) AS people,
        min("timestamp") AS first_time, max("timestamp") AS last_time
      FROM ev WHERE door_id IS NOT NULL GROUP BY 1)
SELECT d.door_id, events, granted, denied, people, granted / events AS success_rate,
  CAST(peak_hour AS INTEGER) AS peak_hour, first_time, last_time, events >= 3 AS active
FROM d JOIN mh USING (door_id)
