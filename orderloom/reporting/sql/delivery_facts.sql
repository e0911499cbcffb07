-- Lateness and delivery days of each arrived order.
-- uses: delivered_orders
SELECT order_id, customer_id, order_estimated_delivery_date < order_delivered_customer_date AS is_late,
    date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6 AS actual_days,
    date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400e6 AS promised_days
FROM delivered_orders WHERE order_delivered_customer_date IS NOT NULL
