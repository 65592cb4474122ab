-- uses: ev
WITH pop AS (SELECT avg(CASE WHEN hour("timestamp") BETWEEN 8 AND 18 THEN 0.0 ELSE 1.0 END) AS pop_off,
                    avg(CASE WHEN isodow("timestamp") >= 6 THEN 1.0 ELSE 0.0 END) AS pop_weekend FROM ev),
p AS (SELECT person_id, count(*) AS events,
        count(*) FILTER (WHERE access_result = 'Denied') / count(*) AS denied_rate,
        count(*) FILTER (WHERE NOT hour("timestamp") BETWEEN 8 AND 18) / count(*) AS off_rate,
        count(*) FILTER (WHERE badge_status IS DISTINCT FROM 'Valid') / count(*) AS bad_rate,
        count(*) FILTER (WHERE isodow("timestamp") >= 6) / count(*) AS weekend_rate
      FROM ev WHERE person_id IS NOT NULL GROUP BY 1),
s AS (SELECT p.*, 40 * denied_rate + 20 * off_rate + 30 * bad_rate
        + CASE WHEN off_rate > 3 * pop_off OR weekend_rate > 3 * pop_weekend THEN 10.0 ELSE 0.0 END AS score
      FROM p, pop)
SELECT *, CASE WHEN score >= 70 THEN 'high' WHEN score >= 40 THEN 'medium' WHEN score >= 20 THEN 'low' ELSE 'minimal' END AS level
FROM s
