-- User replica: each user's highest-cdc_id payload.
WITH d AS (
  SELECT cdc_id, (payload_json::JSON->>'user_id')::BIGINT AS user_id,
         payload_json::JSON->>'email' AS email, payload_json::JSON->>'country' AS country,
         (payload_json::JSON->>'created_at')::TIMESTAMPTZ::TIMESTAMP AS created_at,
         (payload_json::JSON->>'is_deleted')::INTEGER::BOOLEAN AS is_deleted
  FROM change_log WHERE table_name = 'users')
SELECT user_id, email, country, created_at, is_deleted FROM d
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY cdc_id DESC) = 1
