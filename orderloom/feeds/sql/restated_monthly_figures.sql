-- The monthly figures recomputed from scratch, with both feeds applied.
-- uses: merged_orders
WITH all_lines AS (
    SELECT id, order_id, price FROM wh_order_items
    UNION SELECT id, order_id, price FROM order_item_feed ANTI JOIN wh_order_items USING (id) WHERE price > 0
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, sum(price)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS active_customers
FROM merged_orders JOIN all_lines USING (order_id) JOIN wh_customers USING (customer_id)
WHERE order_status = 'delivered' AND month IS NOT NULL
GROUP BY ALL
