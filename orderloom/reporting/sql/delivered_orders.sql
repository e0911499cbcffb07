-- Delivered orders with their purchase month.
SELECT *, make_date(year(order_purchase_timestamp), month(order_purchase_timestamp), 1) AS month
FROM wh_orders WHERE order_status = 'delivered'
