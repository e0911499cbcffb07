-- The distinct products of each delivered order, with each product's number of baskets.
-- uses: sold_lines
SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
FROM sold_lines GROUP BY order_id, product_id
