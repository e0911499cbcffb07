-- Sets in five or more baskets, grown one product at a time.
-- uses: basket_members
WITH RECURSIVE grown (order_id, products) AS (
    SELECT order_id, [product_id] FROM basket_members WHERE baskets >= 5
    UNION ALL
    SELECT order_id, products || [product_id]
    FROM grown JOIN basket_members USING (order_id) WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 5
)
SELECT array_to_string(products, ',') AS bundle, len(products)::INT AS size, count(*) AS orders
FROM grown WHERE len(products) > 1 GROUP BY products
