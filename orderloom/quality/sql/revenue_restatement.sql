-- The change in each month's revenue between two loadable exports, by the first cause that applies to an order.
-- uses: order_contributions, next_order_contributions, load_report, next_load_report
WITH causes AS (
    SELECT order_id, CASE
        WHEN earlier.order_id IS NULL THEN 'added'
        WHEN later.order_id IS NULL THEN 'removed'
        WHEN earlier.order_status <> later.order_status THEN 'status'
        WHEN earlier.month IS DISTINCT FROM later.month THEN 'moved'
        ELSE 'lines' END AS cause
    FROM order_contributions earlier FULL JOIN next_order_contributions later USING (order_id)
),
differences AS (
    SELECT order_id, month, sum(revenue) AS change
    FROM (FROM next_order_contributions UNION ALL SELECT * REPLACE (-revenue AS revenue) FROM order_contributions)
    GROUP BY ALL
)
SELECT month, cause, count(*) AS orders, sum(change)::DOUBLE AS revenue_change
FROM differences JOIN causes USING (order_id)
WHERE month IS NOT NULL AND change <> 0
    AND (SELECT sum(key_violations) FROM (FROM load_report UNION ALL FROM next_load_report)) = 0
GROUP BY ALL
