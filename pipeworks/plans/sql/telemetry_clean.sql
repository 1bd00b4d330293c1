-- Valid telemetry rows with UTC times.
SELECT landing_file, file_modified_at, line_no, event_id, device_id,
       event_time::TIMESTAMPTZ::TIMESTAMP AS event_time, ingest_time::TIMESTAMPTZ::TIMESTAMP AS ingest_time,
       temperature_c, vibration_rms, battery_pct, lat, lon
FROM device_readings
WHERE event_id IS NOT NULL AND device_id IS NOT NULL
  AND temperature_c BETWEEN -40 AND 120 AND vibration_rms BETWEEN 0 AND 10 AND battery_pct BETWEEN 0 AND 100
