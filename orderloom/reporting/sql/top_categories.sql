-- Revenue, orders and average line price per category.
-- uses: sold_lines
SELECT product_category_name, sum(cents) / 100 AS revenue, count(DISTINCT order_id) AS orders,
    round(sum(cents) / count(*)) / 100 AS avg_item_price
FROM sold_lines JOIN wh_products USING (product_id)
GROUP BY ALL ORDER BY revenue DESC, product_category_name
