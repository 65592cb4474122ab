-- uses: ev
WITH r AS (SELECT person_id, "timestamp", row_number() OVER (PARTITION BY person_id ORDER BY "timestamp", event_id) AS seq,
             count(*) OVER (PARTITION BY person_id) AS n FROM ev WHERE person_id IS NOT NULL),
s AS (SELECT *, floor(0.7 * CAST(n AS DOUBLE)) AS s FROM r WHERE n >= 10),
h AS (SELECT person_id, n, hour("timestamp") AS h, count(*) FILTER (WHERE seq <= s) / any_value(s) AS p,
        count(*) FILTER (WHERE seq > s) / (any_value(n) - any_value(s)) AS q FROM s GROUP BY 1, 2, 3),
sim AS (SELECT person_id, n AS events, 1 - sqrt(0.5 * sum(pow(sqrt(p) - sqrt(q), 2))) AS similarity FROM h GROUP BY 1, 2)
SELECT person_id, events, similarity, 'medium' AS severity, 0.75 AS confidence FROM sim WHERE similarity < 0.5
