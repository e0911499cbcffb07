-- The items that pass all three rules, with the median of all distinct items for missing freight.
-- uses: judged_items
SELECT order_id, order_item_id, product_id, seller_id, price,
    coalesce(freight_value, (SELECT median(freight_value) FROM judged_items)) AS freight_value
FROM judged_items WHERE has_price AND has_product AND has_order
