-- Every cleaned row as its key and a map of its other values as text.
-- uses: clean_customers, clean_sellers, clean_products, clean_orders, clean_order_items
SELECT 'customers' AS table_name, customer_id AS row_id, NULL::BIGINT AS order_item_id,
    MAP {'customer_unique_id': customer_unique_id, 'customer_city': customer_city, 'customer_state': customer_state,
        'customer_zip_code_prefix': customer_zip_code_prefix::VARCHAR} AS cells
FROM clean_customers
UNION ALL SELECT 'sellers', seller_id, NULL, MAP {'seller_city': seller_city, 'seller_state': seller_state}
FROM clean_sellers
UNION ALL SELECT 'products', product_id, NULL,
    MAP {'product_category_name': product_category_name, 'product_weight_g': (product_weight_g + 0)::VARCHAR}
FROM clean_products
UNION ALL SELECT 'orders', order_id, NULL,
    MAP {'customer_id': customer_id, 'order_status': order_status,
        'order_purchase_timestamp': order_purchase_timestamp::VARCHAR, 'order_approved_at': order_approved_at::VARCHAR,
        'order_delivered_carrier_date': order_delivered_carrier_date::VARCHAR,
        'order_delivered_customer_date': order_delivered_customer_date::VARCHAR,
        'order_estimated_delivery_date': order_estimated_delivery_date::VARCHAR}
FROM clean_orders
UNION ALL SELECT 'order_items', order_id, order_item_id,
    MAP {'product_id': product_id, 'seller_id': seller_id, 'price': price::VARCHAR,
        'freight_value': (freight_value + 0)::VARCHAR}
FROM clean_order_items
