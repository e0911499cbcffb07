-- Orders and revenue per month, by whether the order is its person's first.
-- uses: sold_orders
SELECT month, CASE WHEN person IS NULL THEN 'unidentified' WHEN nth = 1 THEN 'new' ELSE 'returning' END AS kind,
    count(*) AS orders, sum(cents) / 100 AS revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY purchased, order_id) AS nth
    FROM sold_orders WHERE purchased IS NOT NULL
)
GROUP BY ALL
