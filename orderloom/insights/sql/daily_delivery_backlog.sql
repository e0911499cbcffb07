-- Open and overdue orders, by listing every day on which each order was open.
WITH tracked AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS opened, order_estimated_delivery_date::DATE AS promised,
        if(order_status = 'delivered', order_delivered_customer_date::DATE, NULL) AS closed,
        max(order_purchase_timestamp::DATE) OVER () AS last_day
    FROM wh_orders JOIN wh_customers USING (customer_id)
    WHERE opened IS NOT NULL AND (order_status IN ('processing', 'shipped') OR closed IS NOT NULL)
)
SELECT day, customer_state, count(*) AS open_orders, count(*) FILTER (promised < day) AS overdue_orders
FROM (SELECT *, unnest(generate_series(opened, least(closed - 1, last_day), INTERVAL 1 DAY))::DATE AS day FROM tracked)
GROUP BY ALL
