-- The full cube over month, state and category.
-- uses: sold_lines
SELECT grouping(month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
    grouping(product_category_name) = 0 AS by_category, month, customer_state, product_category_name AS category,
    sum(cents) / 100 AS revenue, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers
FROM sold_lines JOIN wh_products USING (product_id) JOIN wh_customers USING (customer_id)
GROUP BY CUBE (month, customer_state, product_category_name) HAVING count(*) > 0
