-- Families as the transitive closure of the links.
-- uses: basket_members, products_bought_together
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM products_bought_together WHERE 10 * orders_both >= orders_a AND 10 * orders_both >= orders_b
), reachable (product_id, relative) AS (
    SELECT product_id, product_id FROM basket_members
    UNION SELECT product_id, there FROM reachable JOIN links ON here = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY product_id
