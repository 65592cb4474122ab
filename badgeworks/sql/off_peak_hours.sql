-- uses: ev
WITH h AS (SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS events,
             count(*) FILTER (WHERE access_result = 'Granted') / count(*) AS success_rate,
             count(DISTINCT person_id) AS people FROM ev GROUP BY 1),
q AS (SELECT quantile_cont(events, 0.25) AS q25 FROM h)
SELECT hour, events, success_rate, people FROM h, q WHERE events <= q25
