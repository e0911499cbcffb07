-- Distinct accounts, tidied only after the repeats are gone.
-- uses: exported_customers, text_readings
WITH distinct_rows AS (
    SELECT DISTINCT c.* REPLACE (zip.as_whole AS customer_zip_code_prefix)
    FROM exported_customers c LEFT JOIN text_readings zip ON zip.raw_text = c.customer_zip_code_prefix
)
SELECT d.* REPLACE (city.as_title AS customer_city, state.as_code AS customer_state)
FROM distinct_rows d
LEFT JOIN text_readings city ON city.raw_text = d.customer_city
LEFT JOIN text_readings state ON state.raw_text = d.customer_state
