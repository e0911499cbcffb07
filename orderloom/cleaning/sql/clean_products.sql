-- One row per product, with the median for a missing weight.
-- uses: first_product_rows
SELECT * REPLACE (coalesce(product_weight_g, median(product_weight_g) OVER ()) AS product_weight_g)
FROM first_product_rows
