-- Rows and column names of each table, before and after cleaning.
-- uses: clean_customers, clean_sellers, clean_products, clean_orders, clean_order_items
WITH sizes (table_name, raw_rows, clean_rows) AS (
    SELECT 'customers', (SELECT count(*) FROM customers_raw), count(*) FROM clean_customers
    UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers_raw), count(*) FROM clean_sellers
    UNION ALL SELECT 'products', (SELECT count(*) FROM products_raw), count(*) FROM clean_products
    UNION ALL SELECT 'orders', (SELECT count(*) FROM orders_raw), count(*) FROM clean_orders
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items_raw), count(*) FROM clean_order_items
), headers AS (
    SELECT table_name AS export_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS header
    FROM information_schema.columns GROUP BY table_name
)
SELECT unnest(['raw', 'clean']) AS stage, table_name, unnest([raw_rows, clean_rows]) AS row_count,
    unnest([header, replace(header, 'line_no,', '')]) AS column_names
FROM sizes JOIN headers ON export_name = table_name || '_raw'
