SELECT 'severity' AS grouping, severity AS value, count(*) AS events, count(*) FILTER (WHERE blocked) AS blocked,
  count(DISTINCT source_ip) AS distinct_ips FROM security_audit GROUP BY severity
UNION ALL
SELECT 'type', event_type, count(*), count(*) FILTER (WHERE blocked), count(DISTINCT source_ip) FROM security_audit GROUP BY event_type
UNION ALL
SELECT 'total', NULL, count(*), count(*) FILTER (WHERE blocked), count(DISTINCT source_ip) FROM security_audit
