-- Delivered orders with lines and a known account, valued in cents.
-- uses: sold_lines
SELECT order_id, customer_id, customer_unique_id AS person, customer_state, month,
    order_purchase_timestamp AS purchased, sum(cents) AS cents
FROM sold_lines JOIN wh_customers USING (customer_id)
GROUP BY ALL
