-- uses: ev
WITH p AS (SELECT person_id, count(*) AS events, min("timestamp") AS f, max("timestamp") AS l FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
d AS (SELECT door_id, count(*) AS events FROM ev WHERE door_id IS NOT NULL GROUP BY 1),
qp AS (SELECT quantile_cont(events, 0.9) AS q90, quantile_cont(events, 0.25) AS q25 FROM p),
qd AS (SELECT quantile_cont(events, 0.8) AS q80 FROM d)
SELECT count(*) FILTER (WHERE events > q90) AS people_above_q90, count(*) FILTER (WHERE events < q25) AS people_below_q25,
  (SELECT count(*) FROM d, qd WHERE events > q80) AS doors_above_q80,
  count(*) FILTER (WHERE events = 1) AS one_time, count(*) FILTER (WHERE events >= 10) AS regular,
  count(*) FILTER (WHERE events >= 50) AS power,
  avg(floor((epoch_us(l) - epoch_us(f)) / 86400000000)) AS mean_span_days,
  count(*) FILTER (WHERE events > 1) / count(*) AS repeat_share
FROM p, qp
