-- Rows and surplus copies in each export.
-- uses: clean_customers, clean_sellers, exported_products, text_readings, judged_orders, judged_items
WITH distinct_products AS (
    SELECT DISTINCT product_id, product_category_name, as_number
    FROM exported_products LEFT JOIN text_readings ON raw_text = product_weight_g
)
SELECT 'customers' AS table_name, count(*) AS row_count,
    count(*) - (SELECT count(*) FROM clean_customers) AS surplus_rows FROM customers_raw
UNION ALL SELECT 'sellers', count(*), count(*) - (SELECT count(*) FROM clean_sellers) FROM sellers_raw
UNION ALL SELECT 'products', count(*), count(*) - (SELECT count(*) FROM distinct_products) FROM products_raw
UNION ALL SELECT 'orders', count(*), count(*) - (SELECT count(*) FROM judged_orders) FROM orders_raw
UNION ALL SELECT 'order_items', count(*), count(*) - (SELECT count(*) FROM judged_items) FROM order_items_raw
