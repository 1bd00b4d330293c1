-- Additive rule-based churn risk over the trailing 30 dates.
WITH u AS (SELECT DISTINCT * FROM usage_daily),
w AS (SELECT * FROM u WHERE event_date >= (SELECT max(event_date) FROM u) - INTERVAL 29 DAY),
g AS (SELECT user_id, coalesce(sum(support_tickets), 0) AS t, coalesce(sum(usage_minutes), 0) AS us,
             coalesce(sum(sessions), 0) AS s, max(tenure_days) AS te, arg_max(plan, event_date) AS plan
      FROM w GROUP BY user_id)
SELECT user_id, least(greatest(0.10 + CASE WHEN t > 2 THEN 0.04 ELSE 0 END + CASE WHEN us < 250 THEN 0.06 ELSE 0 END
                               + CASE WHEN s < 20 THEN 0.05 ELSE 0 END + CASE WHEN te < 90 THEN 0.03 ELSE 0 END
                               + CASE WHEN plan = 'basic' THEN 0.03 ELSE 0 END
                               - CASE WHEN plan = 'enterprise' THEN 0.02 ELSE 0 END, 0.02), 0.55)::DOUBLE AS churn_risk
FROM g
