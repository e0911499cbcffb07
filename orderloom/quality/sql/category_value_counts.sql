-- The eight categories with the most products.
-- uses: first_product_rows
SELECT product_category_name, count(*) AS products FROM first_product_rows
GROUP BY ALL ORDER BY products DESC, product_category_name LIMIT 8
