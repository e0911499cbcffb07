-- The feed's lines whose order was ever reported delivered.
SELECT DISTINCT id, order_id, product_id, seller_id, price::DOUBLE AS price, created_at FROM order_item_feed
WHERE order_id IN (SELECT order_id FROM order_feed WHERE order_status = 'delivered')
