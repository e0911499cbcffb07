-- The churn rate recomputed in full for every month.
-- uses: sold_orders, personal_orders
WITH cutoffs AS (
    SELECT month, max(purchased) - INTERVAL 90 DAY AS cutoff FROM sold_orders WHERE month IS NOT NULL GROUP BY month
), seen AS (
    SELECT c.month, cutoff, min(purchased) AS first_purchase, max(purchased) AS last_purchase
    FROM cutoffs c LEFT JOIN personal_orders o ON o.month <= c.month
    GROUP BY c.month, cutoff, person
)
SELECT month, cutoff, count(*) FILTER (first_purchase <= cutoff) AS eligible_customers,
    count(*) FILTER (last_purchase < cutoff) AS churned_customers,
    round(1000 * churned_customers / nullif(eligible_customers, 0)) / 10 AS churn_rate_pct
FROM seen GROUP BY month, cutoff
