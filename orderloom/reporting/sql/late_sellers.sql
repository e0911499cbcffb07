-- The fifteen sellers with the highest late rate, of those with twenty or more arrived orders.
-- uses: delivery_facts
SELECT seller_id, count(*) AS delivered_orders, count(nullif(is_late, false)) AS late_orders,
    round(1000 * late_orders / count(*)) / 10 AS late_rate_pct
FROM (SELECT DISTINCT seller_id, order_id FROM wh_order_items) JOIN delivery_facts USING (order_id)
GROUP BY seller_id HAVING count(*) >= 20
ORDER BY 4 DESC, 1 NULLS LAST LIMIT 15
