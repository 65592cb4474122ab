-- uses: ev
WITH p AS (SELECT count(*) AS events FROM ev WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY person_id, door_id),
q AS (SELECT quantile_cont(events, 0.9) AS p90 FROM p)
SELECT count(*) AS pairs, avg(events) AS mean_events, quantile_cont(events, 0.5) AS median_events,
  (SELECT p90 FROM q) AS p90, count(*) FILTER (WHERE events > (SELECT p90 FROM q)) AS above_p90
FROM p
