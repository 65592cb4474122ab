-- uses: ev
WITH g AS (SELECT person_id, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY person_id ORDER BY "timestamp", event_id)) AS gap
           FROM ev WHERE person_id IS NOT NULL)
SELECT person_id, count(*) FILTER (WHERE gap < 30000000) AS rapid_count, 'high' AS severity, 0.9 AS confidence
FROM g GROUP BY 1 HAVING count(*) FILTER (WHERE gap < 30000000) >= 1
