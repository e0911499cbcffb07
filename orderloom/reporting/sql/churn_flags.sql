-- Each person's activity, and whether they are eligible for churn and have churned.
-- uses: customer_activity, sold_orders
WITH clock AS (SELECT max(purchased) - INTERVAL 90 DAY FROM sold_orders)
SELECT *, coalesce(first_purchase <= (FROM clock), false) AS eligible,
    coalesce(last_purchase < (FROM clock), false) AS churned
FROM customer_activity
