WITH q AS (SELECT json_extract_string(metadata, '$.query') AS query, duration FROM perf_metrics
           WHERE metric_type = 'database_query' AND json_valid(metadata)),
p AS (SELECT substr(trim(regexp_replace(regexp_replace(regexp_replace(query, '''[^'']*''', '''?''', 'g'),
                                                         '\b\d+\b', '?', 'g'), '\s+', ' ', 'g')), 1, 100) AS pattern, duration
      FROM q WHERE query IS NOT NULL)
SELECT pattern, count(*) AS count, avg(duration) AS mean, min(duration) AS min, max(duration) AS max FROM p GROUP BY 1
