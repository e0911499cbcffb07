-- Validly priced items without their product or order.
-- uses: judged_items
SELECT order_id, order_item_id, product_id, seller_id, price,
    NOT has_product AS missing_product, NOT has_order AS missing_order
FROM judged_items WHERE has_price AND NOT (has_product AND has_order)
