-- Latest valid reading per event id.
WITH c AS (
  SELECT *, event_time::TIMESTAMPTZ::TIMESTAMP AS et, ingest_time::TIMESTAMPTZ::TIMESTAMP AS it
  FROM device_readings
  WHERE event_id IS NOT NULL AND device_id IS NOT NULL
    AND temperature_c BETWEEN -40 AND 120 AND vibration_rms BETWEEN 0 AND 10 AND battery_pct BETWEEN 0 AND 100)
SELECT event_id, device_id, et AS event_time, it AS ingest_time, temperature_c, vibration_rms, battery_pct, lat, lon
FROM c QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY it DESC, file_modified_at DESC, line_no DESC) = 1
