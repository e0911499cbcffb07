-- Orders, value and steps reached per month and status.
WITH timelines AS (
    SELECT *, (SELECT sum(price) FROM wh_order_items i WHERE i.order_id = o.order_id) AS worth,
        [step FOR step IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date] IF step IS NOT NULL] AS steps
    FROM wh_orders o
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, order_status, count(*) AS orders,
    coalesce(sum(worth), 0)::DOUBLE AS order_value, count(order_approved_at) AS approved,
    count(order_delivered_carrier_date) AS handed_over, count(order_delivered_customer_date) AS arrived,
    count(*) FILTER (steps <> list_sort(steps)) AS out_of_sequence
FROM timelines GROUP BY ALL
