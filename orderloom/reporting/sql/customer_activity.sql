-- Each person's orders and first and last purchase.
-- uses: sold_orders
SELECT person AS customer_unique_id, count(*) AS orders,
    min(purchased) AS first_purchase, max(purchased) AS last_purchase
FROM sold_orders WHERE person IS NOT NULL GROUP BY person
