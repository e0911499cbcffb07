-- Each cleaned order with its purchase month and the revenue that it adds to it.
-- uses: clean_orders, loaded_items
SELECT order_id, order_status, date_trunc('month', order_purchase_timestamp)::DATE AS month,
    coalesce(sum(price) FILTER (order_status = 'delivered'), 0) AS revenue
FROM clean_orders LEFT JOIN loaded_items USING (order_id)
GROUP BY ALL
