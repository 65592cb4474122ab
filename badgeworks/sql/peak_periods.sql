-- uses: ev
WITH h AS (SELECT CAST(hour("timestamp") AS VARCHAR) AS value, count(*) AS events FROM ev GROUP BY 1),
w AS (SELECT dayname("timestamp") AS value, count(*) AS events FROM ev GROUP BY 1),
q AS (SELECT strftime(time_bucket(INTERVAL 15 MINUTE, "timestamp"), '%H:%M') AS value, count(*) AS events FROM ev GROUP BY 1),
i AS (SELECT max(events) / avg(events) AS intensity FROM h),
r AS (SELECT 'hour' AS grain, row_number() OVER (ORDER BY events DESC, value) AS rank, value, events FROM h
      UNION ALL SELECT 'weekday', row_number() OVER (ORDER BY events DESC, value), value, events FROM w
      UNION ALL SELECT 'quarter', row_number() OVER (ORDER BY events DESC, value), value, events FROM q)
SELECT grain, CAST(rank AS INTEGER) AS rank, value, events, intensity FROM r, i
WHERE rank <= CASE grain WHEN 'hour' THEN 3 WHEN 'weekday' THEN 2 ELSE 5 END
