-- uses: ev
WITH p AS (SELECT person_id, count(*) AS n, count(*) FILTER (WHERE access_result = 'Granted') AS g,
             stddev_samp(hour("timestamp")) AS hsd FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
d AS (SELECT person_id, CAST("timestamp" AS DATE) AS d, count(*) AS c FROM ev WHERE person_id IS NOT NULL GROUP BY 1, 2),
cv AS (SELECT person_id, count(*) AS days, stddev_samp(c) / avg(c) AS cv FROM d GROUP BY 1),
q AS (SELECT quantile_cont(n, 0.8) AS q80, quantile_cont(n, 0.2) AS q20 FROM p),
r AS (SELECT p.*, n >= 3 AND coalesce(hsd < 4, false) AND (coalesce(cv < 1, false) OR days = 1) AS regular
      FROM p JOIN cv USING (person_id))
SELECT person_id, n AS events, g / n AS success,
  CASE WHEN n >= q80 THEN CASE WHEN g / n > 0.9 THEN 'power' ELSE 'security_risk' END
       WHEN n >= q20 THEN CASE WHEN regular THEN 'regular' ELSE 'irregular' END ELSE 'occasional' END AS segment
FROM r, q
