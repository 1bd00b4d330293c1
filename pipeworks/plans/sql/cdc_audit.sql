-- One audit row per change record at as_of 2025-07-01.
SELECT cdc_id, table_name, op, pk, TIMESTAMP '2025-07-01 00:00:00' AS applied_at FROM change_log
