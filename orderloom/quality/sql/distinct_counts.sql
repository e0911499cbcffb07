-- Accounts, people, raw category spellings and cleaned categories.
-- uses: exported_customers, exported_products, first_product_rows
SELECT count(DISTINCT customer_id) AS accounts, count(DISTINCT customer_unique_id) AS people,
    (SELECT count(DISTINCT product_category_name) FROM exported_products) AS raw_spellings,
    (SELECT count(DISTINCT product_category_name) FROM first_product_rows) AS categories
FROM exported_customers
