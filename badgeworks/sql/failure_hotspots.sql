-- uses: ev
WITH d AS (SELECT * FROM ev WHERE access_result = 'Denied'),
s AS (SELECT CAST(hour("timestamp") AS INTEGER) AS hour, isodow("timestamp") AS wd, dayname("timestamp") AS day_name,
        count(*) AS denials, count(DISTINCT person_id) AS people FROM d GROUP BY 1, 2, 3),
dd AS (SELECT door_id, count(*) AS denials, count(DISTINCT person_id) AS people FROM d WHERE door_id IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT 'slot' AS kind, CAST(row_number() OVER (ORDER BY denials DESC, hour, wd) AS INTEGER) AS rank, hour, day_name,
                 CAST(NULL AS VARCHAR) AS door_id, denials, people FROM s) WHERE rank <= 5
UNION ALL
SELECT * FROM (SELECT 'door' AS kind, CAST(row_number() OVER (ORDER BY denials DESC, door_id) AS INTEGER) AS rank,
                 CAST(NULL AS INTEGER) AS hour, CAST(NULL AS VARCHAR) AS day_name, door_id, denials, people FROM dd) WHERE rank <= 10
