-- The two medians and how many rows each fills.
-- uses: first_product_rows, judged_items
SELECT 'product_weight_g' AS column_name, count(product_weight_g) AS readable_rows,
    count(*) - count(product_weight_g) AS filled_rows, median(product_weight_g) AS median
FROM first_product_rows
UNION ALL
SELECT 'freight_value', count(freight_value), count(*) - count(freight_value), median(freight_value) FROM judged_items
