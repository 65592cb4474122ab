-- uses: ev
SELECT event_id, 'off_hours' AS rule, 'medium' AS severity, 0.7 AS confidence FROM ev WHERE NOT hour("timestamp") BETWEEN 8 AND 18
UNION ALL SELECT event_id, 'late_night', 'low', 0.6 FROM ev WHERE hour("timestamp") >= 23 OR hour("timestamp") <= 5
UNION ALL SELECT event_id, 'night_window', 'medium', 0.75 FROM ev WHERE hour("timestamp") >= 22 OR hour("timestamp") <= 5
UNION ALL SELECT event_id, 'failure', 'high', 0.9 FROM ev
  WHERE contains(lower(access_result), 'denied') OR contains(lower(access_result), 'fail') OR contains(lower(access_result), 'reject')
