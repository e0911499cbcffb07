-- Every distinct text of the exports' dirty columns, with each way in which cleaning can read it.
WITH texts AS (
    SELECT unnest([customer_city, customer_state, customer_zip_code_prefix]) AS raw_text FROM customers_raw
    UNION SELECT unnest([seller_city, seller_state]) FROM sellers_raw
    UNION SELECT unnest([product_category_name, product_weight_g]) FROM products_raw
    UNION SELECT unnest([order_item_id, freight_value]) FROM order_items_raw
), stripped AS (
    SELECT raw_text, regexp_replace(raw_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare
    FROM texts WHERE raw_text IS NOT NULL
)
SELECT
    raw_text,
    upper(bare) AS as_code,
    coalesce(
        array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(bare, '\pL+|\PL+')], ''), ''
    ) AS as_title,
    regexp_replace(regexp_replace(lower(bare), '[\t-\r\x{85}\pZ]+', '_', 'g'), '[^a-z_]', '', 'g') AS as_slug,
    CASE WHEN regexp_full_match(bare, '[+-]?\d+(\.0)?') THEN TRY_CAST(bare AS BIGINT) END AS as_whole,
    CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(bare AS DOUBLE))
        THEN TRY_CAST(bare AS DOUBLE) END AS as_number
FROM stripped
