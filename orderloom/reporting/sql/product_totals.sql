-- Delivered cents and units of each product.
-- uses: sold_lines
SELECT product_id, sum(cents) AS cents, count(*) AS units_sold FROM sold_lines GROUP BY product_id
