-- uses: ev
WITH g AS (SELECT epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY person_id ORDER BY "timestamp", event_id)) AS gap
           FROM ev WHERE person_id IS NOT NULL)
SELECT count(*) FILTER (WHERE hour("timestamp") < 6 OR hour("timestamp") > 22) AS night,
  count(*) FILTER (WHERE isodow("timestamp") >= 6) AS weekend, count(*) FILTER (WHERE hour("timestamp") BETWEEN 0 AND 4) AS early,
  count(*) FILTER (WHERE hour("timestamp") IN (23, 0, 1)) AS around_midnight,
  (SELECT count(*) FROM g WHERE gap < 120000000) AS rapid
FROM ev
