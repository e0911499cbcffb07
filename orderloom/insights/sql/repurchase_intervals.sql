-- Each person's orders in sequence.
-- uses: personal_orders
SELECT order_id, person AS customer_unique_id, row_number() OVER own AS order_number,
    date_diff('microsecond', lag(purchased) OVER own, purchased) / 86400e6 AS days_since_previous,
    sum(cents) OVER own / 100 AS spend_to_date
FROM personal_orders WINDOW own AS (PARTITION BY person ORDER BY purchased, order_id)
