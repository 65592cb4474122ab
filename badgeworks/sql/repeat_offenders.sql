-- uses: ev
WITH m AS (
  SELECT 'denials' AS rule, * FROM ev WHERE access_result = 'Denied'
  UNION ALL SELECT 'unauthorized', * FROM ev WHERE access_result = 'Denied' OR badge_status = 'Invalid' OR entry_without_badge
  UNION ALL SELECT 'bad_badge', * FROM ev WHERE badge_status IS DISTINCT FROM 'Valid'
  UNION ALL SELECT 'night', * FROM ev WHERE hour("timestamp") < 6 OR hour("timestamp") > 22),
g AS (SELECT rule, person_id, count(*) AS events, count(DISTINCT door_id) AS doors, min("timestamp") AS first_time,
        max("timestamp") AS last_time FROM m WHERE person_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN rule = 'denials' THEN CASE WHEN events >= 5 THEN 'high' ELSE 'medium' END END AS severity
FROM g WHERE events >= CASE WHEN rule = 'night' THEN 5 ELSE 3 END
