-- The ten catalogued products with the most revenue.
-- uses: product_totals
SELECT product_id, product_category_name, cents / 100 AS revenue, units_sold
FROM product_totals JOIN wh_products USING (product_id)
ORDER BY cents DESC, product_id LIMIT 10
