-- Each distinct price text and the amount it stands for.
WITH texts AS (
    SELECT price AS raw_text, count(*) AS occurrences,
        regexp_replace(replace(price, 'R$', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare,
        CASE WHEN bare LIKE '%,%' THEN translate(bare, ',.', '.') ELSE bare END AS numeral
    FROM order_items_raw WHERE price IS NOT NULL GROUP BY price
)
SELECT raw_text, occurrences,
    CASE WHEN regexp_full_match(numeral, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(numeral AS DECIMAL(18, 2))::DOUBLE END AS price
FROM texts
