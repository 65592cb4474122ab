-- uses: ev
SELECT door_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Denied') AS denials,
  count(*) FILTER (WHERE access_result = 'Denied') / count(*) AS rate, 'high' AS severity, 0.85 AS confidence
FROM ev WHERE door_id IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE access_result = 'Denied') / count(*) > 0.3 AND count(*) FILTER (WHERE access_result = 'Denied') >= 5
