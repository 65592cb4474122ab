-- uses: ev
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS events,
  count(*) FILTER (WHERE access_result = 'Granted') AS granted,
  count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate
FROM ev GROUP BY 1
