-- Lines priced far from their product's median.
SELECT id, order_id, product_id, cents / 100 AS price, middle / 100 AS median_price,
    CASE WHEN cents > 5 * middle THEN 'high' WHEN 5 * cents < middle THEN 'low' END AS direction
FROM (
    SELECT *, median(cents) OVER (PARTITION BY product_id) AS middle
    FROM (SELECT *, (price::DECIMAL(38, 2) * 100)::DOUBLE AS cents FROM wh_order_items)
)
WHERE direction IS NOT NULL
