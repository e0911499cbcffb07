-- All primary key values of each table, before and after cleaning.
-- uses: exported_customers, exported_sellers, exported_products, exported_orders
-- uses: clean_customers, clean_sellers, clean_products, clean_orders
SELECT 'raw' AS stage, 'customers' AS table_name, coalesce(list(customer_id), []) AS keys FROM exported_customers
UNION ALL SELECT 'raw', 'sellers', coalesce(list(seller_id), []) FROM exported_sellers
UNION ALL SELECT 'raw', 'products', coalesce(list(product_id), []) FROM exported_products
UNION ALL SELECT 'raw', 'orders', coalesce(list(order_id), []) FROM exported_orders
UNION ALL SELECT 'clean', 'customers', coalesce(list(customer_id), []) FROM clean_customers
UNION ALL SELECT 'clean', 'sellers', coalesce(list(seller_id), []) FROM clean_sellers
UNION ALL SELECT 'clean', 'products', coalesce(list(product_id), []) FROM clean_products
UNION ALL SELECT 'clean', 'orders', coalesce(list(order_id), []) FROM clean_orders
