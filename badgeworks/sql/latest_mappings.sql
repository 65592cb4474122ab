WITH r AS (SELECT *, row_number() OVER (PARTITION BY fingerprint ORDER BY saved_at DESC, filename DESC) AS rk,
             count(*) OVER (PARTITION BY fingerprint) AS saves FROM mapping_history)
SELECT fingerprint, saved_at, filename, headers, mappings, column_count, row_count, saves FROM r WHERE rk = 1
