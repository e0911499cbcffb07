-- Days whose order count is far from the median of the same weekday in the seven weeks before.
WITH days AS (
    SELECT day, count(order_id) AS orders
    FROM (
        SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT order_purchase_timestamp::DATE AS bought FROM wh_orders)
    )
    LEFT JOIN wh_orders ON order_purchase_timestamp::DATE = day
    GROUP BY day
)
SELECT today.day, today.orders, median(earlier.orders)::BIGINT AS usual_orders,
    2 * (sqrt(today.orders) - sqrt(usual_orders)) AS deviation
FROM days today JOIN days earlier ON today.day - earlier.day IN (7, 14, 21, 28, 35, 42, 49)
GROUP BY today.day, today.orders
HAVING count(*) = 7 AND abs(deviation) > 4 AND 4 * abs(today.orders - usual_orders) > usual_orders
