-- uses: ev
WITH h AS (SELECT person_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS events FROM ev
           WHERE person_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, avg(events) OVER (PARTITION BY person_id) AS person_mean FROM h)
SELECT person_id, hour_start, events, person_mean, 'medium' AS severity, 0.7 AS confidence
FROM m WHERE events > 5 * person_mean AND events > 10
