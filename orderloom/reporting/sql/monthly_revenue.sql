-- Revenue and orders per month.
-- uses: sold_lines
SELECT month, sum(cents) / 100 AS revenue, count(DISTINCT order_id) AS orders
FROM sold_lines GROUP BY month ORDER BY month NULLS LAST
