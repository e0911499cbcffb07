-- Delivered lines with their buyer and category.
-- uses: sold_lines
SELECT id, order_id, month, customer_unique_id, customer_state, product_id, product_category_name, seller_id,
    cents / 100 AS price, freight_value
FROM sold_lines JOIN wh_products USING (product_id) JOIN wh_customers USING (customer_id)
