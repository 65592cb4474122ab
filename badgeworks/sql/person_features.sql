-- uses: ev
WITH p AS (SELECT person_id, count(*) AS events, count(DISTINCT door_id) AS doors, stddev_samp(hour("timestamp")) AS hour_sd,
             count(*) FILTER (WHERE isodow("timestamp") >= 6) / count(*) AS weekend_rate,
             count(*) FILTER (WHERE hour("timestamp") BETWEEN 8 AND 18) / count(*) AS business_rate,
             count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate
           FROM ev WHERE person_id IS NOT NULL GROUP BY 1)
SELECT person_id, CAST(events AS DOUBLE) AS events, CAST(doors AS DOUBLE) AS doors, coalesce(hour_sd, 0.0) AS hour_sd,
  weekend_rate, business_rate, success_rate,
  coalesce(CASE WHEN doors > 0 THEN events / doors END, 0.0) AS events_per_door,
  coalesce(1 - hour_sd / 12, 0.0) AS hour_regularity
FROM p
