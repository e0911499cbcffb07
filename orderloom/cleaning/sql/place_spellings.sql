-- Each spelling of a city or state and its tidied form.
-- uses: exported_customers, exported_sellers, text_readings
WITH cells (kind, raw_text) AS (
    SELECT unnest(['city', 'state']), unnest([customer_city, customer_state]) FROM exported_customers
    UNION ALL SELECT unnest(['city', 'state']), unnest([seller_city, seller_state]) FROM exported_sellers
)
SELECT kind, raw_text, count(*) AS occurrences, if(kind = 'city', as_title, as_code) AS tidied
FROM cells JOIN text_readings USING (raw_text)
GROUP BY ALL
