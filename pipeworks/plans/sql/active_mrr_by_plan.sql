-- Active subscriptions of non-deleted users per plan.
WITH s AS (
  SELECT (payload_json::JSON->>'sub_id')::BIGINT AS sub_id, (payload_json::JSON->>'user_id')::BIGINT AS user_id,
         payload_json::JSON->>'plan' AS plan, payload_json::JSON->>'status' AS status,
         (payload_json::JSON->>'mrr_usd')::DOUBLE AS mrr_usd, cdc_id
  FROM change_log WHERE table_name = 'subscriptions'
  QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY cdc_id DESC) = 1),
u AS (
  SELECT (payload_json::JSON->>'user_id')::BIGINT AS user_id,
         (payload_json::JSON->>'is_deleted')::INTEGER::BOOLEAN AS is_deleted
  FROM change_log WHERE table_name = 'users'
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY cdc_id DESC) = 1)
SELECT plan, count(*)::BIGINT AS subscriptions, sum(mrr_usd)::DOUBLE AS mrr_usd,
       count(DISTINCT user_id)::BIGINT AS users
FROM s WHERE status = 'active' AND user_id IN (SELECT user_id FROM u WHERE is_deleted = false)
GROUP BY plan
