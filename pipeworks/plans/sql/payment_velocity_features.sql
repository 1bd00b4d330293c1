-- Each payment beside the earlier payments of its merchant.
WITH p AS (SELECT DISTINCT * FROM card_payments)
SELECT a.txn_id, a.merchant_id, a.txn_ts,
       count(b.txn_id) FILTER (b.txn_ts >= a.txn_ts - INTERVAL 1 HOUR) AS payments_1h,
       count(b.txn_id) FILTER (b.txn_ts >= a.txn_ts - INTERVAL 168 HOUR) AS payments_7d,
       avg(b.amount_usd) FILTER (b.txn_ts >= a.txn_ts - INTERVAL 168 HOUR) AS mean_amount_7d,
       count(b.txn_id) FILTER (b.country = a.country) = 0 AS new_country
FROM p a LEFT JOIN p b ON b.merchant_id = a.merchant_id AND b.txn_ts < a.txn_ts
GROUP BY a.txn_id, a.merchant_id, a.txn_ts
