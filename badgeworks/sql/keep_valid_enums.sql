-- uses: ev
SELECT * FROM ev WHERE access_result IN ('Granted', 'Denied', 'Timeout', 'Error')
  AND badge_status IN ('Valid', 'Invalid', 'Expired', 'Suspended')
