-- uses: ev
SELECT (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 3.6e9 AS elapsed_hours,
  CAST(count(DISTINCT hour("timestamp")) AS INTEGER) AS distinct_hours, stddev_samp(hour("timestamp")) AS hour_sd,
  CAST(max(hour("timestamp")) - min(hour("timestamp")) AS INTEGER) AS hour_range,
  1 - count(DISTINCT hour("timestamp")) / 24.0 AS concentration
FROM ev
