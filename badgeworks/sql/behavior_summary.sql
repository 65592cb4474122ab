-- uses: ev
WITH p AS (SELECT person_id, count(*) AS events, count(DISTINCT hour("timestamp")) AS hours, count(DISTINCT door_id) AS doors,
             count(*) FILTER (WHERE isodow("timestamp") >= 6) AS weekend,
             count(*) FILTER (WHERE NOT hour("timestamp") BETWEEN 8 AND 18) AS off,
             count(*) FILTER (WHERE access_result = 'Denied') AS denied
           FROM ev WHERE person_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS people, sum(events) / count(*) AS events_per_person,
  (SELECT count(*) FILTER (WHERE access_result = 'Granted') / count(*) FROM ev) AS success_rate,
  avg(hours) AS mean_hours, avg(doors) AS mean_doors,
  count(*) FILTER (WHERE weekend > 0) / count(*) AS weekend_share,
  count(*) FILTER (WHERE off > 0) / count(*) AS off_hours_share,
  count(*) FILTER (WHERE denied >= 5) AS heavy_deniers
FROM p
