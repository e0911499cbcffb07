-- All history, and every quarter in which an order of any status was bought.
SELECT 'all' AS period
UNION SELECT year(order_purchase_timestamp) || '-Q' || quarter(order_purchase_timestamp)
FROM wh_orders WHERE order_purchase_timestamp IS NOT NULL
