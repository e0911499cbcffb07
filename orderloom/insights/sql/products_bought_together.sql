-- Pairs that share three or more baskets, by brute force.
-- uses: basket_members
SELECT *, orders_both / orders_a AS confidence_a_to_b, orders_both / orders_b AS confidence_b_to_a,
    orders_both * (SELECT count(DISTINCT order_id) FROM basket_members) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
        a.baskets AS orders_a, b.baskets AS orders_b
    FROM basket_members a JOIN basket_members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE orders_both >= 3
