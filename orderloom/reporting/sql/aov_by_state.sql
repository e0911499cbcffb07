-- Average order value per state, the null state included.
-- uses: sold_orders
SELECT customer_state, count(cents) AS orders, round(sum(cents) / orders) / 100 AS avg_order_value
FROM sold_orders GROUP BY customer_state ORDER BY 3 DESC, 1 NULLS LAST
