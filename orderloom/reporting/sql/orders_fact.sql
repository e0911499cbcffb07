-- The order-level fact table.
-- uses: sold_orders
SELECT order_id, purchased AS order_purchase_timestamp, person AS customer_unique_id, customer_state,
    cents / 100 AS order_value, month
FROM sold_orders
