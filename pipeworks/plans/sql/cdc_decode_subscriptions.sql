-- Subscription change records as typed rows.
SELECT cdc_id, op, (payload_json::JSON->>'sub_id')::BIGINT AS sub_id,
       (payload_json::JSON->>'user_id')::BIGINT AS user_id, payload_json::JSON->>'plan' AS plan,
       payload_json::JSON->>'status' AS status, (payload_json::JSON->>'mrr_usd')::DOUBLE AS mrr_usd,
       (payload_json::JSON->>'started_at')::TIMESTAMPTZ::TIMESTAMP AS started_at,
       (payload_json::JSON->>'ended_at')::TIMESTAMPTZ::TIMESTAMP AS ended_at
FROM change_log WHERE table_name = 'subscriptions'
