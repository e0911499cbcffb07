-- The share of people with more than one order.
-- uses: customer_activity
SELECT count(nullif(orders, 1)) AS repeat_customers, count(orders) AS total_customers,
    round(1000 * repeat_customers / nullif(total_customers, 0)) / 10 AS repeat_rate_pct
FROM customer_activity
