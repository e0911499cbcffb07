-- Delivery days per route.
-- uses: delivery_facts
SELECT seller_state, customer_state, count(*) AS orders, count(*) FILTER (is_late) AS late_orders,
    median(actual_days) AS median_days, quantile_cont(actual_days, 0.9) AS p90_days
FROM (SELECT DISTINCT order_id, seller_state FROM wh_order_items JOIN wh_sellers USING (seller_id))
JOIN delivery_facts USING (order_id) JOIN wh_customers USING (customer_id)
WHERE actual_days IS NOT NULL
GROUP BY ALL
