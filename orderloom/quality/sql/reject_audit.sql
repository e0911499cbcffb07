-- The rows that each cleaning rule drops.
-- uses: duplicate_counts, first_product_rows, judged_orders, judged_items
SELECT table_name, 'duplicate' AS reason,
    if(table_name = 'products', row_count - (SELECT count(*) FROM first_product_rows), surplus_rows) AS rejected_rows
FROM duplicate_counts
UNION ALL SELECT 'orders', 'status', count(*) FROM judged_orders WHERE NOT has_status
UNION ALL SELECT 'orders', 'customer', count(*) FROM judged_orders WHERE has_status AND NOT has_customer
UNION ALL SELECT 'order_items', 'price', count(*) FROM judged_items WHERE NOT has_price
UNION ALL SELECT 'order_items', 'product', count(*) FROM judged_items WHERE has_price AND NOT has_product
UNION ALL SELECT 'order_items', 'order', count(*) FROM judged_items WHERE has_price AND NOT has_order
