WITH l AS (SELECT *, row_number() OVER (PARTITION BY fingerprint ORDER BY saved_at DESC, filename DESC) AS rk FROM mapping_history)
SELECT count(DISTINCT fingerprint) AS mappings, count(*) AS saves,
  (SELECT coalesce(sum(coalesce(len(devices), 0)), 0) FROM l WHERE rk = 1) AS devices, max(saved_at) AS latest_saved_at
FROM mapping_history
