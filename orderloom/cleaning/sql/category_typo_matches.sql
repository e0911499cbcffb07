-- The nearest standard name, within two edits, of each non-standard category.
-- uses: first_product_rows, standard_categories
WITH odd_names AS (
    SELECT product_category_name, count(*) AS products FROM first_product_rows
    WHERE product_category_name <> 'unknown' AND product_category_name NOT IN (FROM standard_categories)
    GROUP BY ALL
)
SELECT odd_names.*, standard_name AS suggestion,
    levenshtein(replace(product_category_name, '_', ''), replace(standard_name, '_', ''))::INT AS distance
FROM odd_names LEFT JOIN standard_categories
    ON levenshtein(replace(product_category_name, '_', ''), replace(standard_name, '_', '')) <= 2
QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY distance, standard_name) = 1
