-- Each distinct time text, read by the first format that fits.
WITH texts AS (
    SELECT raw_text, count(*) AS occurrences,
        regexp_replace(raw_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare
    FROM (
        SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date]) AS raw_text
        FROM orders_raw
    )
    WHERE raw_text IS NOT NULL
    GROUP BY raw_text
), readings AS (
    SELECT *,
        regexp_full_match(bare, '\d\d?/\d\d?/\d{4}( [\d:]+)?') AND bare NOT LIKE '%/0000%' AS slashed,
        CASE WHEN regexp_full_match(bare, '\d{4}-[\d-]+([ T][\d:]+(\.\d{1,6})?)?') AND bare NOT LIKE '0000%' THEN
            try_strptime(replace(bare, 'T', ' '),
                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
        END AS iso,
        CASE WHEN slashed THEN try_strptime(bare, '%d/%m/%Y %H:%M') END AS day_first,
        CASE WHEN slashed THEN
            try_strptime(bare, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S', '%d/%m/%Y', '%d/%m/%Y %H:%M:%S'])
        END AS fallback
    FROM texts
)
SELECT raw_text, occurrences,
    CASE WHEN iso IS NOT NULL THEN 'iso' WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN fallback IS NOT NULL THEN 'fallback' ELSE 'unreadable' END AS form,
    coalesce(iso, day_first, fallback) AS parsed
FROM readings
