-- uses: ev
SELECT 'person' AS kind, person_id AS id, count(*) AS events,
  count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate
FROM ev WHERE person_id IS NOT NULL GROUP BY 2 HAVING count(*) FILTER (WHERE access_result = 'Granted') / count(*) < 0.5
UNION ALL
SELECT 'door', door_id, count(*), count(*) FILTER (WHERE access_result = 'Granted') / count(*)
FROM ev WHERE door_id IS NOT NULL GROUP BY 2 HAVING count(*) FILTER (WHERE access_result = 'Granted') / count(*) < 0.5
