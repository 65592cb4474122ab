-- uses: ev
WITH p AS (SELECT person_id, count(DISTINCT door_id) AS doors FROM ev WHERE person_id IS NOT NULL AND door_id IS NOT NULL GROUP BY 1),
s AS (SELECT avg(doors) m, stddev_samp(doors) sd FROM p)
SELECT person_id, doors, 'low' AS severity, 0.7 AS confidence FROM p, s WHERE doors > m + 2 * sd
