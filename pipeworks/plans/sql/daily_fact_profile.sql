-- Profile of the daily order fact (NaN amounts count as NULL).
WITH f AS (SELECT event_date, order_id, customer_id,
                  CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amount_usd,
                  is_refund, loaded_at FROM daily_order_facts),
a AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE event_date IS NULL) AS n1, count(*) FILTER (WHERE order_id IS NULL) AS n2,
             count(*) FILTER (WHERE customer_id IS NULL) AS n3, count(*) FILTER (WHERE amount_usd IS NULL) AS n4,
             count(*) FILTER (WHERE is_refund IS NULL) AS n5, count(*) FILTER (WHERE loaded_at IS NULL) AS n6,
             avg(is_refund) AS refund_rate, max(loaded_at) AS newest FROM f)
SELECT n::BIGINT AS row_count,
       greatest(n1, n2, n3, n4, n5, n6)::DOUBLE / n AS max_null_rate,
       refund_rate::DOUBLE AS refund_rate,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - newest) / 3.6e9 AS data_age_hours
FROM a
