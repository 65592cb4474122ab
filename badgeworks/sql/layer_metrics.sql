-- uses: ev
WITH layers AS (SELECT * FROM (VALUES ('Perimeter'), ('General Access'), ('Restricted'), ('Critical'), ('Core')) t(layer)),
dl AS (SELECT door_id, layer FROM doors WHERE layer IN ('Perimeter', 'General Access', 'Restricted', 'Critical', 'Core')),
nd AS (SELECT layer, count(*) AS doors FROM dl GROUP BY 1),
g AS (SELECT layer, count(*) AS events, count(DISTINCT person_id) AS people,
        count(*) FILTER (WHERE access_result = 'Denied') AS denials, count(*) FILTER (WHERE access_result = 'Granted') AS granted
      FROM ev JOIN dl USING (door_id) GROUP BY 1)
SELECT layers.layer, coalesce(doors, 0) AS doors, coalesce(events, 0) AS events, coalesce(people, 0) AS people,
  coalesce(denials, 0) AS denials,
  CASE WHEN coalesce(doors, 0) = 0 THEN 100.0 WHEN coalesce(events, 0) = 0 THEN 0.0 ELSE 100.0 * granted / events END AS success_pct
FROM layers LEFT JOIN nd USING (layer) LEFT JOIN g USING (layer)
