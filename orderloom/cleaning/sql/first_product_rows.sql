-- Each product's first row, before missing weights are filled.
-- uses: exported_products, text_readings, category_spellings
SELECT product_id, category AS product_category_name, as_number AS product_weight_g
FROM exported_products p
JOIN category_spellings ON spelling IS NOT DISTINCT FROM p.product_category_name
LEFT JOIN text_readings ON raw_text = p.product_weight_g
QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
