-- uses: ev
WITH layers AS (SELECT * FROM (VALUES ('Perimeter', 1), ('General Access', 2), ('Restricted', 3), ('Critical', 5), ('Core', 8)) t(layer, w)),
dl AS (SELECT door_id, layer FROM doors WHERE layer IN ('Perimeter', 'General Access', 'Restricted', 'Critical', 'Core')),
g AS (SELECT layer, count(*) AS events, count(*) FILTER (WHERE access_result = 'Granted') AS granted FROM ev JOIN dl USING (door_id) GROUP BY 1),
s AS (SELECT coalesce(sum(w * 100.0 * granted / events) / sum(w), 100.0) AS score FROM layers JOIN g USING (layer) WHERE events > 0)
SELECT score, CASE WHEN score >= 95 THEN 'Excellent' WHEN score >= 90 THEN 'Good' WHEN score >= 80 THEN 'Fair' ELSE 'Poor' END AS grade FROM s
