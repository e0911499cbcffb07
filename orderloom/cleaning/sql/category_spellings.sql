-- Each raw category spelling and the name it ends up with.
-- uses: exported_products, text_readings, standard_categories
WITH spellings AS (
    SELECT product_category_name AS spelling, count(*) AS occurrences, coalesce(as_slug, 'unknown') AS slug
    FROM exported_products LEFT JOIN text_readings ON raw_text = product_category_name
    GROUP BY ALL
)
SELECT spellings.*, coalesce(standard_name, slug) AS category, standard_name IS NOT NULL AS is_standard
FROM spellings LEFT JOIN standard_categories ON replace(standard_name, '_', '') = replace(slug, '_', '')
