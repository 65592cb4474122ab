-- uses: ev
WITH p AS (SELECT person_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
             count(DISTINCT door_id) AS doors FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(events, 0.8) AS q80, quantile_cont(events, 0.2) AS q20 FROM p)
SELECT person_id, events,
  CASE WHEN events >= q80 THEN 'power' WHEN events >= q20 THEN 'regular' ELSE 'occasional' END AS activity,
  CASE WHEN doors = 1 THEN 'single' WHEN doors > 3 THEN 'multi' END AS door_class,
  round(granted / events, 3) AS success,
  CASE WHEN round(granted / events, 3) > 0.95 THEN 'high' WHEN round(granted / events, 3) < 0.7 THEN 'problematic' END AS success_class
FROM p, q
