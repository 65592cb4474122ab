-- uses: ev
WITH pop AS (SELECT count(*) FILTER (WHERE access_result = 'Denied') / count(*) AS population_rate FROM ev),
p AS (SELECT person_id, count(*) AS events, count(*) FILTER (WHERE access_result = 'Denied') / count(*) AS denied_rate
      FROM ev WHERE person_id IS NOT NULL GROUP BY 1)
SELECT person_id, events, denied_rate, population_rate FROM p, pop
WHERE denied_rate > 3 * population_rate AND denied_rate > 0.1
