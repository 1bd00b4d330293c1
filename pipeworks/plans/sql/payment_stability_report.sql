-- Each date's payments against all payments of the seven dates before it.
WITH p AS (SELECT DISTINCT * FROM card_payments),
d AS (SELECT txn_ts::DATE AS txn_date, count(*) AS volume FROM p GROUP BY 1),
both_sets AS (
  SELECT d.txn_date, p.*, p.txn_ts::DATE = d.txn_date AS today
  FROM d JOIN p ON p.txn_ts::DATE BETWEEN d.txn_date - 7 AND d.txn_date),
sizes AS (SELECT txn_date, count(*) FILTER (today) AS volume, count(*) FILTER (NOT today) AS baseline_volume
          FROM both_sets GROUP BY txn_date),
long AS (
  SELECT txn_date, today, 'merchant_id' AS feature, merchant_id AS value FROM both_sets
  UNION ALL SELECT txn_date, today, 'country', country FROM both_sets
  UNION ALL SELECT txn_date, today, 'payment_method', payment_method FROM both_sets
  UNION ALL SELECT txn_date, today, 'device', device FROM both_sets),
shares AS (
  SELECT txn_date, feature, value, count(*) FILTER (today) AS t, count(*) FILTER (NOT today) AS b
  FROM long GROUP BY ALL),
steps AS (
  SELECT DISTINCT txn_date, amount_usd, count(*) FILTER (today) OVER w AS t, count(*) FILTER (NOT today) OVER w AS b
  FROM both_sets WINDOW w AS (PARTITION BY txn_date ORDER BY amount_usd))
SELECT txn_date, feature, volume, baseline_volume,
       CASE WHEN baseline_volume > 0 THEN sum(abs(t / volume - b / baseline_volume)) / 2 END AS distance
FROM shares JOIN sizes USING (txn_date) GROUP BY txn_date, feature, volume, baseline_volume
UNION ALL
SELECT txn_date, 'amount_usd', volume, baseline_volume,
       CASE WHEN baseline_volume > 0 THEN max(abs(t / volume - b / baseline_volume)) END
FROM steps JOIN sizes USING (txn_date) GROUP BY txn_date, volume, baseline_volume
