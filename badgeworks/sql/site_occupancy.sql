-- uses: ev
WITH v AS (SELECT d.facility_id, e.person_id, min(e."timestamp") AS a, max(e."timestamp") AS b
           FROM ev e JOIN doors d USING (door_id)
           WHERE e.access_result = 'Granted' AND e.person_id IS NOT NULL AND d.facility_id IS NOT NULL
           GROUP BY d.facility_id, e.person_id, CAST(e."timestamp" AS DATE)),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS hour_start FROM v)
SELECT facility_id, hour_start, count(DISTINCT person_id) AS people,
  count(DISTINCT person_id) FILTER (WHERE person_id IN (SELECT person_id FROM people WHERE is_visitor)) AS visitors,
  count(*) FILTER (WHERE date_trunc('hour', a) = hour_start) AS arrivals
FROM h GROUP BY facility_id, hour_start
