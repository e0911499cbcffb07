-- The delivered revenue that each breakdown covers.
-- uses: sold_lines
WITH coverage AS (
    SELECT order_id, cents, unnest([
        'all',
        if(product_id IN (SELECT product_id FROM wh_products), 'category', NULL),
        if(c.customer_id IS NOT NULL AND month IS NOT NULL, 'monthly', NULL),
        if(customer_state IS NOT NULL, 'region', NULL),
        if(customer_unique_id IS NOT NULL, 'person', NULL)
    ]) AS breakdown
    FROM sold_lines l LEFT JOIN wh_customers c ON c.customer_id = l.customer_id
)
SELECT breakdown, coalesce(sum(cents), 0) / 100 AS revenue, count(DISTINCT order_id) AS orders,
    ((SELECT coalesce(sum(cents), 0) FROM sold_lines) - coalesce(sum(cents), 0)) / 100 AS missing_revenue
FROM (SELECT unnest(['all', 'category', 'monthly', 'region', 'person']) AS breakdown)
LEFT JOIN coverage USING (breakdown)
GROUP BY breakdown
