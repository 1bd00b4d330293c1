-- Every subscription's revenue at every month's end, compared with the month before.
WITH log AS (
  SELECT cdc_id, emitted_at::TIMESTAMPTZ::TIMESTAMP AS emitted, (payload_json::JSON->>'sub_id')::BIGINT AS sub_id,
         CASE WHEN payload_json::JSON->>'status' = 'active' THEN coalesce((payload_json::JSON->>'mrr_usd')::DOUBLE, 0) ELSE 0 END AS mrr
  FROM change_log WHERE table_name = 'subscriptions'),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(emitted)), date_trunc('month', max(emitted)), INTERVAL 1 MONTH))::DATE AS month FROM log),
subs AS (SELECT DISTINCT sub_id FROM log WHERE sub_id IS NOT NULL),
ends AS (
  SELECT month, sub_id, coalesce(arg_max(mrr, cdc_id), 0) AS mrr
  FROM months CROSS JOIN subs LEFT JOIN log USING (sub_id)
  WHERE emitted < month + INTERVAL 1 MONTH GROUP BY month, sub_id),
pairs AS (
  SELECT month, coalesce(e.mrr, 0) AS b, coalesce(p.mrr, 0) AS a
  FROM months CROSS JOIN subs LEFT JOIN ends e USING (month, sub_id)
  LEFT JOIN ends p ON p.sub_id = subs.sub_id AND p.month = months.month - INTERVAL 1 MONTH)
SELECT month, sum(a) AS opening_mrr, sum(CASE WHEN a = 0 AND b > a THEN b - a ELSE 0 END) AS new_mrr,
       sum(CASE WHEN a <> 0 AND b > a THEN b - a ELSE 0 END) AS expansion_mrr,
       sum(CASE WHEN b <> 0 AND b < a THEN a - b ELSE 0 END) AS contraction_mrr,
       sum(CASE WHEN b = 0 AND b < a THEN a - b ELSE 0 END) AS churned_mrr,
       sum(b) AS closing_mrr, count(*) FILTER (b > 0) AS active_subscriptions
FROM pairs GROUP BY month
