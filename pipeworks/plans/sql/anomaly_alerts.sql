-- Batch-relative anomaly score from the stand-in normality -amount_usd.
WITH p AS (SELECT DISTINCT * FROM card_payments),
x AS (SELECT *, -amount_usd AS nx FROM p),
b AS (SELECT min(nx) AS lo, max(nx) AS hi FROM x)
SELECT txn_id, txn_ts, merchant_id, country, payment_method, device, amount_usd, is_chargeback,
       TIMESTAMP '2026-01-01 00:00:00' AS scored_at,
       round_even(1 - (nx - lo) / (hi - lo + 1e-9), 4) AS anomaly_score,
       (round_even(1 - (nx - lo) / (hi - lo + 1e-9), 4) >= 0.8)::INTEGER AS alert
FROM x, b
