-- Each distinct text of the plain numeric columns and the number it stands for.
-- uses: exported_customers, exported_products, exported_items, text_readings
WITH cells (column_name, is_whole, raw_text) AS (
    SELECT 'customer_zip_code_prefix', true, customer_zip_code_prefix FROM exported_customers
    UNION ALL SELECT 'product_weight_g', false, product_weight_g FROM exported_products
    UNION ALL SELECT 'order_item_id', true, order_item_id FROM exported_items
    UNION ALL SELECT 'freight_value', false, freight_value FROM exported_items
)
SELECT column_name, raw_text, count(*) AS occurrences, if(is_whole, as_whole::DOUBLE, as_number) AS number
FROM cells JOIN text_readings USING (raw_text)
GROUP BY ALL
