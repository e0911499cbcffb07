-- Delivered lines booked more than once.
-- uses: sold_lines
SELECT min(id) AS first_id, order_id, order_item_id, product_id, seller_id, cents / 100 AS price,
    count(*) AS copies, cents * (count(*) - 1) / 100 AS surplus_revenue
FROM sold_lines
GROUP BY order_id, order_item_id, product_id, seller_id, cents HAVING copies > 1
