-- One churn feature row per user over the trailing 30 dates of distinct usage rows.
WITH u AS (SELECT DISTINCT * FROM usage_daily),
w AS (SELECT * FROM u WHERE event_date >= (SELECT max(event_date) FROM u) - INTERVAL 29 DAY),
g AS (SELECT user_id, arg_max(plan, event_date) AS plan, arg_max(country, event_date) AS country,
             max(tenure_days) AS tenure_end, arg_max(mrr_usd, event_date) AS mrr_usd,
             sum(sessions) AS s, sum(support_tickets) AS t, sum(usage_minutes) AS u,
             count(*) FILTER (WHERE sessions > 0 OR usage_minutes > 0) AS a,
             avg(sessions) AS sa, avg(usage_minutes) AS ua, arg_max(churn_30d, event_date) AS churn_30d
      FROM w GROUP BY user_id)
SELECT user_id, plan, country, tenure_end::INTEGER AS tenure_end, mrr_usd, s::BIGINT AS sessions_30,
       t::BIGINT AS tickets_30, u::DOUBLE AS usage_30, a::BIGINT AS days_active_30,
       sa::DOUBLE AS sessions_avg_daily, ua::DOUBLE AS usage_avg_daily,
       CASE WHEN a = 0 THEN NULL ELSE s::DOUBLE / a END AS sessions_per_active_day,
       CASE WHEN a = 0 THEN NULL ELSE u / a END AS usage_per_active_day,
       CASE WHEN s = 0 THEN NULL ELSE 100.0 * t / s END AS tickets_per_100_sessions,
       CASE WHEN s = 0 THEN NULL ELSE u / s END AS usage_per_session,
       churn_30d::INTEGER AS churn_30d
FROM g
