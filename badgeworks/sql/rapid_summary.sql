-- uses: ev
WITH g AS (SELECT person_id, epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY person_id ORDER BY "timestamp", event_id)) AS gap
           FROM ev WHERE person_id IS NOT NULL)
SELECT count(*) AS events, count(DISTINCT person_id) AS people FROM g WHERE gap < 60000000
