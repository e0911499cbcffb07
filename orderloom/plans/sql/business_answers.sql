-- The numeric cells of all eight answers.
-- uses: monthly_revenue, revenue_growth, top_products, top_categories
-- uses: customer_retention, aov_by_state, late_sellers, delivery_by_state
WITH answer_rows (question, row_key, measures, numbers) AS (
    SELECT 'monthly_revenue', month::VARCHAR, ['revenue', 'orders'], [revenue, orders] FROM monthly_revenue
    UNION ALL SELECT 'revenue_growth', month::VARCHAR, ['revenue', 'mom_growth_pct'],
        [revenue, mom_growth_pct] FROM revenue_growth
    UNION ALL SELECT 'top_products', product_id, ['revenue', 'units_sold'], [revenue, units_sold] FROM top_products
    UNION ALL SELECT 'top_categories', product_category_name, ['revenue', 'orders', 'avg_item_price'],
        [revenue, orders, avg_item_price] FROM top_categories
    UNION ALL SELECT 'customer_retention', NULL, ['repeat_customers', 'total_customers', 'repeat_rate_pct'],
        [repeat_customers, total_customers, repeat_rate_pct] FROM customer_retention
    UNION ALL SELECT 'aov_by_state', customer_state, ['orders', 'avg_order_value'],
        [orders, avg_order_value] FROM aov_by_state
    UNION ALL SELECT 'late_sellers', seller_id, ['delivered_orders', 'late_orders', 'late_rate_pct'],
        [delivered_orders, late_orders, late_rate_pct] FROM late_sellers
    UNION ALL SELECT 'delivery_by_state', customer_state, ['avg_actual_delivery_days', 'avg_promised_delivery_days'],
        [avg_actual_delivery_days, avg_promised_delivery_days] FROM delivery_by_state
)
SELECT question, row_key, unnest(measures) AS measure, unnest(numbers) AS value FROM answer_rows
