-- uses: ev
WITH r AS (SELECT count(*) FILTER (WHERE access_result = 'Denied') / count(*) AS d,
             count(*) FILTER (WHERE hour("timestamp") < 6 OR hour("timestamp") > 22) / count(*) AS n,
             count(*) FILTER (WHERE badge_status IS DISTINCT FROM 'Valid') / count(*) AS b FROM ev),
t AS (SELECT 'high_denial' AS threat, CASE WHEN d > 0.25 THEN 'high' ELSE 'medium' END AS severity, d AS rate FROM r WHERE d > 0.15
      UNION ALL SELECT 'night_activity', 'medium', n FROM r WHERE n > 0.1
      UNION ALL SELECT 'badge_problems', CASE WHEN b > 0.15 THEN 'high' ELSE 'medium' END, b FROM r WHERE b > 0.05),
o AS (SELECT CASE WHEN count(*) FILTER (WHERE severity = 'high') >= 2 THEN 'critical'
                  WHEN count(*) FILTER (WHERE severity = 'high') = 1 THEN 'high'
                  WHEN count(*) > 0 THEN 'medium' ELSE 'low' END AS overall FROM t)
SELECT threat, severity, rate, overall FROM t, o
UNION ALL SELECT NULL, NULL, NULL, overall FROM o WHERE NOT EXISTS (SELECT 1 FROM t)
