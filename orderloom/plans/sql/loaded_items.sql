-- The cleaned items in the shape of the warehouse table.
-- uses: clean_order_items
SELECT row_number() OVER () AS id, * REPLACE (price::DECIMAL(18, 2) AS price) FROM clean_order_items
