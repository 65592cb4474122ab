-- uses: ev
SELECT event_id, "timestamp", person_id, door_id, access_result, badge_status FROM ev
WHERE "timestamp" >= TIMESTAMP '2024-02-01 00:00:00' AND "timestamp" <= TIMESTAMP '2024-02-07 23:59:59.999999'
  AND access_result = 'Denied'
ORDER BY "timestamp" DESC, event_id LIMIT 10000
