-- uses: ev
WITH t AS (SELECT count(*) FILTER (WHERE badge_status IS DISTINCT FROM 'Valid') AS bad, count(*) AS n FROM ev)
SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS person_id, bad AS events, bad / n AS rate, 'high' AS severity, 0.9 AS confidence
FROM t WHERE n > 0 AND bad / n > 0.1
UNION ALL
SELECT 'person', person_id, count(*), CAST(NULL AS DOUBLE), 'medium', 0.85 FROM ev
WHERE badge_status IS DISTINCT FROM 'Valid' AND person_id IS NOT NULL GROUP BY person_id HAVING count(*) >= 3
