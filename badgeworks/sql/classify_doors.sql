-- uses: ev
WITH d AS (SELECT door_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted,
             count(DISTINCT person_id) AS people FROM ev WHERE door_id IS NOT NULL GROUP BY 1),
q AS (SELECT quantile_cont(events, 0.8) AS q80, quantile_cont(events, 0.2) AS q20, quantile_cont(people, 0.8) AS p80 FROM d)
SELECT door_id, events,
  CASE WHEN events >= q80 THEN 'high' WHEN events >= q20 THEN 'medium' ELSE 'low' END AS traffic,
  round(granted / events, 3) AS success,
  CASE WHEN round(granted / events, 3) > 0.95 THEN 'high' WHEN round(granted / events, 3) < 0.7 THEN 'problematic' END AS success_class,
  people, people > p80 AS popular
FROM d, q
