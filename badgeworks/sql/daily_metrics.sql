-- uses: ev
SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS events,
  count(*) FILTER (WHERE access_result = 'Granted') AS granted,
  count(*) - count(*) FILTER (WHERE access_result = 'Granted') AS not_granted,
  count(DISTINCT person_id) AS people, count(DISTINCT door_id) AS doors,
  count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate
FROM ev GROUP BY 1
