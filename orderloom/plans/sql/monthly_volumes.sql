-- Orders of any status, their lines and the lines' value per purchase month.
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(DISTINCT order_id) AS orders,
    count(id) AS item_rows, coalesce(sum(price), 0)::DOUBLE AS item_value
FROM wh_orders LEFT JOIN wh_order_items USING (order_id)
GROUP BY ALL
