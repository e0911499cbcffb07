-- The distinct raw orders, with whether each passes the status rule and the customer rule.
-- uses: exported_orders, exported_customers
SELECT *,
    coalesce(order_status IN ('delivered', 'shipped', 'processing', 'canceled', 'unavailable'), false) AS has_status,
    coalesce(customer_id IN (SELECT customer_id FROM exported_customers), false) AS has_customer
FROM (SELECT DISTINCT * FROM exported_orders)
