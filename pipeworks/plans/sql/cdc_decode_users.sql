-- User change records as typed rows (offsets parsed to UTC).
SELECT cdc_id, op, (payload_json::JSON->>'user_id')::BIGINT AS user_id,
       payload_json::JSON->>'email' AS email, payload_json::JSON->>'country' AS country,
       (payload_json::JSON->>'created_at')::TIMESTAMPTZ::TIMESTAMP AS created_at,
       (payload_json::JSON->>'is_deleted')::INTEGER::BOOLEAN AS is_deleted
FROM change_log WHERE table_name = 'users'
