-- uses: ev
WITH d AS (SELECT person_id, CAST("timestamp" AS DATE) AS d, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
cv AS (SELECT person_id, count(*) AS days, stddev_samp(c) / avg(c) AS cv FROM d GROUP BY 1),
p AS (SELECT person_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
        count(*) FILTER (WHERE access_result = 'Denied') AS denied, count(DISTINCT door_id) AS doors,
        min("timestamp") AS first_time, max("timestamp") AS last_time,
        count(*) FILTER (WHERE NOT hour("timestamp") BETWEEN 8 AND 18) AS off_hours,
        count(*) FILTER (WHERE isodow("timestamp") >= 6) AS weekend
      FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
s AS (SELECT *, CAST(floor((epoch_us(last_time) - epoch_us(first_time)) / 86400000000) AS BIGINT) AS span_days FROM p)
SELECT s.person_id, events, granted, denied, doors, first_time, last_time, span_days, granted / events AS success_rate,
  events / greatest(span_days, 1) AS events_per_day, events / (span_days + 1) AS frequency, off_hours, weekend,
  CASE WHEN days > 1 THEN 1 - cv END AS consistency
FROM s JOIN cv USING (person_id)
