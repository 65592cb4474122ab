-- uses: ev
WITH p AS (SELECT person_id, count(*) AS events FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
s AS (SELECT avg(events) m, stddev_samp(events) sd, count(*) n FROM p)
SELECT person_id, events, abs(events - m) / sd AS z FROM p, s WHERE n > 3 AND sd > 0 AND abs(events - m) > 2.5 * sd
