-- The distinct raw items, typed, with whether each passes the price, product and order rules.
-- uses: exported_items, exported_products, text_readings, parse_prices, judged_orders
WITH distinct_rows AS (
    SELECT DISTINCT i.* REPLACE (item.as_whole AS order_item_id, freight.as_number AS freight_value)
    FROM exported_items i
    LEFT JOIN text_readings item ON item.raw_text = i.order_item_id
    LEFT JOIN text_readings freight ON freight.raw_text = i.freight_value
)
SELECT d.* REPLACE (parsed.price AS price),
    coalesce(parsed.price > 0, false) AS has_price,
    coalesce(product_id IN (SELECT product_id FROM exported_products), false) AS has_product,
    coalesce(order_id IN (SELECT order_id FROM judged_orders WHERE has_status AND has_customer), false) AS has_order
FROM distinct_rows d LEFT JOIN parse_prices parsed ON parsed.raw_text = d.price
