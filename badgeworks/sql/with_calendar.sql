-- uses: ev
SELECT event_id, "timestamp", CAST("timestamp" AS DATE) AS event_date, CAST(hour("timestamp") AS INTEGER) AS hour,
  CAST(minute("timestamp") AS INTEGER) AS minute, dayname("timestamp") AS day_name,
  CAST(isodow("timestamp") - 1 AS INTEGER) AS weekday, CAST(weekofyear("timestamp") AS INTEGER) AS iso_week,
  CAST(month("timestamp") AS INTEGER) AS month, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS quarter_start,
  hour("timestamp") + minute("timestamp") / 60.0 AS hour_fraction, isodow("timestamp") >= 6 AS is_weekend,
  hour("timestamp") BETWEEN 8 AND 18 AS is_business, hour("timestamp") < 6 OR hour("timestamp") > 22 AS is_night
FROM ev
