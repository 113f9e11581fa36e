-- Hourly on-time decision counts per rule and action.
WITH ev AS (SELECT DISTINCT * FROM link_log)
SELECT date_trunc('hour', logged_at) AS window_start, rule, action, count(*) AS events, avg(score) AS mean_score
FROM ev WHERE NOT (received_at - logged_at > INTERVAL 24 HOURS)
GROUP BY ALL
