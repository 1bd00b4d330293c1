-- At every time a record was emitted, the highest-cdc_id record so far; then its changes of state.
WITH r AS (
  SELECT cdc_id, emitted_at::TIMESTAMPTZ::TIMESTAMP AS t, (payload_json::JSON->>'sub_id')::BIGINT AS sub_id,
         (payload_json::JSON->>'user_id')::BIGINT AS user_id, payload_json::JSON->>'plan' AS plan,
         payload_json::JSON->>'status' AS status, (payload_json::JSON->>'mrr_usd')::DOUBLE AS mrr_usd
  FROM change_log WHERE table_name = 'subscriptions'),
known AS (
  SELECT a.sub_id, a.t, max(b.cdc_id) AS cdc_id
  FROM (SELECT DISTINCT sub_id, t FROM r) a JOIN r b ON b.sub_id = a.sub_id AND b.t <= a.t GROUP BY a.sub_id, a.t),
s AS (SELECT k.t AS valid_from, r.* EXCLUDE (t), row(r.user_id, r.plan, r.status, r.mrr_usd)::VARCHAR AS state
      FROM known k JOIN r USING (cdc_id)),
c AS (SELECT * FROM s
      QUALIFY coalesce(lag(state) OVER (PARTITION BY sub_id ORDER BY valid_from) <> state, true))
SELECT sub_id, valid_from, lead(valid_from) OVER (PARTITION BY sub_id ORDER BY valid_from) AS valid_to,
       user_id, plan, status, mrr_usd FROM c
