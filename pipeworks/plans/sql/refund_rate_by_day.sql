-- Refund rate per event date.
SELECT event_date, count(*)::BIGINT AS rows, avg(is_refund)::DOUBLE AS refund_rate,
       coalesce(avg(is_refund) <= 0.08, false) AS passed
FROM daily_order_facts GROUP BY event_date
