-- Every seller's sales and delivery record.
-- uses: sold_lines
WITH shipments AS (
    SELECT seller_id, order_id, sum(cents) AS cents, order_delivered_customer_date AS arrived,
        order_estimated_delivery_date AS promised,
        date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 86400e6 AS dispatch_days
    FROM sold_lines GROUP BY ALL
)
SELECT seller_id, seller_state, coalesce(sum(cents), 0) / 100 AS revenue, count(order_id) AS orders,
    count(arrived) AS dated_orders, count(*) FILTER (arrived > promised) AS late_orders,
    round(1000 * late_orders / nullif(dated_orders, 0)) / 10 AS late_rate_pct,
    median(dispatch_days) AS median_dispatch_days
FROM wh_sellers LEFT JOIN shipments USING (seller_id)
GROUP BY seller_id, seller_state
