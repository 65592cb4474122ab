-- uses: ev
WITH h AS (SELECT date_trunc('hour', "timestamp") AS hour_start, CAST(count(*) AS DOUBLE) AS events,
             CAST(count(DISTINCT person_id) AS DOUBLE) AS people, CAST(count(DISTINCT door_id) AS DOUBLE) AS doors,
             count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate FROM ev GROUP BY 1)
SELECT hour_start, events, people, doors, success_rate, CAST(hour(hour_start) AS DOUBLE) AS hour,
  CASE WHEN isodow(hour_start) >= 6 THEN 1.0 ELSE 0.0 END AS is_weekend,
  CASE WHEN hour(hour_start) BETWEEN 8 AND 18 THEN 1.0 ELSE 0.0 END AS is_business,
  sin(2 * pi() * hour(hour_start) / 24) AS hour_sin, cos(2 * pi() * hour(hour_start) / 24) AS hour_cos,
  coalesce(lag(events) OVER (ORDER BY hour_start), avg(events) OVER ()) AS prev_events,
  coalesce(lag(success_rate) OVER (ORDER BY hour_start), avg(success_rate) OVER ()) AS prev_success
FROM h
