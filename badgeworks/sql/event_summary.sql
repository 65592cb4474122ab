-- uses: ev
WITH p AS (SELECT person_id, count(*) c FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
d AS (SELECT door_id, count(*) c FROM ev WHERE door_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS events,
        count(*) FILTER (WHERE access_result = 'Granted') AS granted,
        count(*) FILTER (WHERE access_result = 'Denied') AS denied,
        count(DISTINCT CAST("timestamp" AS DATE)) AS days,
        min("timestamp") AS first_time, max("timestamp") AS last_time FROM ev)
SELECT events, (SELECT count(*) FROM p) AS people, (SELECT count(*) FROM d) AS doors, days, granted, denied,
  events - granted AS not_granted, granted / events AS success_rate, denied / events AS denied_rate,
  first_time, last_time, CAST(floor((epoch_us(last_time) - epoch_us(first_time)) / 86400000000) AS BIGINT) AS span_days,
  CASE WHEN epoch_us(last_time) > epoch_us(first_time)
       THEN events / ((epoch_us(last_time) - epoch_us(first_time)) / 3600000000.0) END AS events_per_hour,
  (SELECT person_id FROM p ORDER BY c DESC, person_id LIMIT 1) AS top_person,
  (SELECT door_id FROM d ORDER BY c DESC, door_id LIMIT 1) AS top_door
FROM t
