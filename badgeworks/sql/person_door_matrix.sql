-- uses: ev
SELECT person_id, door_id, count(*) AS events,
  count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate,
  min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ev WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1, 2
