-- Child rows whose parent is missing.
-- uses: primary_key_lists, exported_orders, exported_items, clean_orders, clean_order_items
WITH children (stage, foreign_key, table_name, keys) AS (
    SELECT 'raw', 'orders.customer_id', 'customers', list(customer_id) FROM exported_orders
    UNION ALL SELECT 'raw', 'order_items.order_id', 'orders', list(order_id) FROM exported_items
    UNION ALL SELECT 'raw', 'order_items.product_id', 'products', list(product_id) FROM exported_items
    UNION ALL SELECT 'raw', 'order_items.seller_id', 'sellers', list(seller_id) FROM exported_items
    UNION ALL SELECT 'clean', 'orders.customer_id', 'customers', list(customer_id) FROM clean_orders
    UNION ALL SELECT 'clean', 'order_items.order_id', 'orders', list(order_id) FROM clean_order_items
    UNION ALL SELECT 'clean', 'order_items.product_id', 'products', list(product_id) FROM clean_order_items
    UNION ALL SELECT 'clean', 'order_items.seller_id', 'sellers', list(seller_id) FROM clean_order_items
)
SELECT stage, foreign_key, count(id) AS checked_rows,
    count(id) FILTER (found IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (found IS NULL) AS missing_keys,
    orphan_rows = 0 AS passed
FROM (SELECT stage, foreign_key, table_name, unnest(coalesce(keys, [NULL])) AS id FROM children)
LEFT JOIN (SELECT DISTINCT stage, table_name, unnest(keys) AS id, true AS found FROM primary_key_lists)
    USING (stage, table_name, id)
GROUP BY stage, foreign_key
