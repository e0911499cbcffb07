-- The order fact without its month.
-- uses: orders_fact
SELECT * EXCLUDE (month) FROM orders_fact
