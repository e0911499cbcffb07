-- Each category's ten best products.
-- uses: product_totals
SELECT product_category_name, row_number() OVER (category ORDER BY cents DESC, product_id)::INT AS position,
    product_id, cents / 100 AS revenue, units_sold,
    round(1000 * cents / nullif(sum(cents) OVER category, 0)) / 10 AS share_pct
FROM product_totals JOIN wh_products USING (product_id)
WINDOW category AS (PARTITION BY product_category_name)
QUALIFY position <= 10
