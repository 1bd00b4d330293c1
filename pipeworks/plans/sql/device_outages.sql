-- Silences of more than 12 hours between a device's curated events, and up to the latest event of all.
WITH v AS (
  SELECT landing_file, file_modified_at,
         string_agg(md5(concat_ws('|', line_no, event_id, device_id, event_time, ingest_time,
                                   temperature_c, vibration_rms, battery_pct, lat, lon)), ',' ORDER BY line_no) AS h
  FROM device_readings GROUP BY ALL),
p AS (SELECT landing_file, file_modified_at FROM v
      QUALIFY coalesce(lag(h) OVER (PARTITION BY landing_file ORDER BY file_modified_at) <> h, true)),
c AS (
  SELECT r.*, event_time::TIMESTAMPTZ::TIMESTAMP AS et, ingest_time::TIMESTAMPTZ::TIMESTAMP AS it
  FROM device_readings r JOIN p USING (landing_file, file_modified_at)
  WHERE event_id IS NOT NULL AND device_id IS NOT NULL
    AND temperature_c BETWEEN -40 AND 120 AND vibration_rms BETWEEN 0 AND 10 AND battery_pct BETWEEN 0 AND 100),
w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY landing_file, file_modified_at, event_id
                                                  ORDER BY it DESC, line_no DESC) = 1),
curated AS (
  SELECT event_id, device_id, et AS event_time, it AS ingest_time, temperature_c, vibration_rms, battery_pct, lat, lon
  FROM w QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_modified_at, landing_file) = 1),
e AS (SELECT device_id, event_time AS silent_from, min(battery_pct) AS last_battery_pct
      FROM curated WHERE event_time IS NOT NULL GROUP BY ALL),
g AS (SELECT *, lead(silent_from) OVER (PARTITION BY device_id ORDER BY silent_from) AS silent_to,
             (SELECT max(event_time) FROM curated) AS latest FROM e)
SELECT device_id, silent_from, silent_to,
       (epoch_us(coalesce(silent_to, latest)) - epoch_us(silent_from)) / 3600000000 AS hours, last_battery_pct
FROM g WHERE coalesce(silent_to, latest) - silent_from > INTERVAL 12 HOUR
