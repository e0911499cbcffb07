-- The 90-day churn rate.
-- uses: churn_flags, sold_orders
SELECT (SELECT max(purchased) - INTERVAL 90 DAY FROM sold_orders) AS cutoff,
    count(*) FILTER (eligible) AS eligible_customers, count(*) FILTER (churned) AS churned_customers,
    round(1000 * churned_customers / nullif(eligible_customers, 0)) / 10 AS churn_rate_pct
FROM churn_flags
