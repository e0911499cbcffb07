-- Sold orders that have both a person and a purchase time.
-- uses: sold_orders
SELECT * FROM sold_orders WHERE person IS NOT NULL AND purchased IS NOT NULL
