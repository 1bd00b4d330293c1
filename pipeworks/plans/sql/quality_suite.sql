-- Six checks on the daily order fact at as_of 2026-01-01.
WITH f AS (SELECT event_date, order_id, customer_id,
                  CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amount_usd,
                  is_refund, loaded_at FROM daily_order_facts),
a AS (SELECT count(*) AS n, count(DISTINCT order_id) AS d,
             greatest(count(*) FILTER (WHERE event_date IS NULL), count(*) FILTER (WHERE order_id IS NULL),
                      count(*) FILTER (WHERE customer_id IS NULL), count(*) FILTER (WHERE amount_usd IS NULL),
                      count(*) FILTER (WHERE is_refund IS NULL), count(*) FILTER (WHERE loaded_at IS NULL))::DOUBLE
               / count(*) AS mnr,
             avg(is_refund) AS rr,
             epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(loaded_at)) / 3.6e9 AS age FROM f),
c AS (
  SELECT 1 AS check_order, 'schema_expected_columns' AS check_name, 1.0::DOUBLE AS metric, true AS passed FROM a
  UNION ALL SELECT 2, 'order_id_unique', (n - d)::DOUBLE, n = d FROM a
  UNION ALL SELECT 3, 'max_null_rate_under_threshold', mnr, coalesce(mnr <= 0.02, false) FROM a
  UNION ALL SELECT 4, 'row_count_in_range', n::DOUBLE, n BETWEEN 3000 AND 126000 FROM a
  UNION ALL SELECT 5, 'refund_rate_under_threshold', rr, coalesce(rr <= 0.08, false) FROM a
  UNION ALL SELECT 6, 'freshness_within_sla_hours', age, coalesce(age <= 30, false) FROM a)
SELECT check_order::INTEGER AS check_order, check_name, metric, passed,
       bool_and(passed) OVER () AS overall_pass
FROM c
