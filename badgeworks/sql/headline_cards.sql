-- uses: ev
WITH t AS (SELECT count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS s, count(*) AS n,
             count(DISTINCT person_id) AS p FROM ev)
SELECT s AS success_rate, least(100.0, 100 * s + 20) AS score,
  CASE WHEN s > 0.9 THEN 'Low' WHEN s > 0.7 THEN 'Medium' WHEN s IS NOT NULL THEN 'High' END AS risk_level,
  CASE WHEN s < 0.5 THEN 'Critical' WHEN s < 0.8 THEN 'Warning' WHEN s IS NOT NULL THEN 'Normal' END AS threat_level,
  CASE WHEN s > 0.8 THEN 'Normal' WHEN s IS NOT NULL THEN 'Unusual' END AS behavior,
  CASE WHEN p > 0 THEN n / p ELSE 0.0 END AS events_per_person
FROM t
