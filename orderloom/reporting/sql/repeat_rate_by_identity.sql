-- The repeat rate by person and by account.
-- uses: repeat_rate, sold_orders
SELECT 'person' AS identity, * FROM repeat_rate
UNION ALL
SELECT 'account', count(nullif(orders, 1)), count(*), round(1000 * count(nullif(orders, 1)) / nullif(count(*), 0)) / 10
FROM (SELECT count(*) AS orders FROM sold_orders GROUP BY customer_id)
