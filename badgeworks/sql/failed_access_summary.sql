-- uses: ev
SELECT count(*) AS events, count(*) FILTER (WHERE access_result = 'Denied') AS denials,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE access_result = 'Denied') / count(*) END AS rate,
  CASE WHEN count(*) FILTER (WHERE access_result = 'Denied') / count(*) > 0.2 THEN 'high'
       WHEN count(*) FILTER (WHERE access_result = 'Denied') / count(*) > 0.1 THEN 'medium' ELSE 'low' END AS risk
FROM ev
