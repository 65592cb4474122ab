-- uses: ev
WITH h AS (SELECT person_id, hour("timestamp") h, count(*) c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
mh AS (SELECT person_id, arg_min(h, (-c, h)) AS modal_hour FROM h GROUP BY 1),
dn AS (SELECT person_id, dayname("timestamp") dn, count(*) c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
md AS (SELECT person_id, arg_min(dn, (-c, dn)) AS modal_day FROM dn GROUP BY 1),
p AS (SELECT person_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
        count(*) FILTER (WHERE access_result = 'Denied') AS denied, count(DISTINCT door_id) AS doors,
        min("timestamp") AS first_time, max("timestamp") AS last_time
      FROM ev WHERE person_id IS NOT NULL GROUP BY 1)
SELECT p.person_id, events, granted, denied, events - granted AS not_granted, doors, first_time, last_time,
  CAST(floor((epoch_us(last_time) - epoch_us(first_time)) / 86400000000) AS BIGINT) AS span_days,
  granted / events AS success_rate, CAST(modal_hour AS INTEGER) AS modal_hour, modal_day, events >= 3 AS active
FROM p JOIN mh USING (person_id) JOIN md USING (person_id)
