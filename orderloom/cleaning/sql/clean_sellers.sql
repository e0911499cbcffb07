-- Distinct sellers, tidied only after the repeats are gone.
-- uses: exported_sellers, text_readings
SELECT seller_id, city.as_title AS seller_city, state.as_code AS seller_state
FROM (SELECT DISTINCT * FROM exported_sellers) d
LEFT JOIN text_readings city ON city.raw_text = d.seller_city
LEFT JOIN text_readings state ON state.raw_text = d.seller_state
