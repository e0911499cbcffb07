-- Every value of the dashboard's JSON bundle.
-- uses: monthly_trend, category_breakdown, region_breakdown, kpi_summary
WITH records (section, position, fields, texts) AS (
    SELECT 'monthly', row_number() OVER (ORDER BY month),
        ['month', 'revenue', 'orders', 'active_customers', 'aov', 'mom_growth_pct'],
        [month || ' 00:00:00'] || [revenue, orders, active_customers, aov, mom_growth_pct]::VARCHAR[]
    FROM monthly_trend
    UNION ALL
    SELECT 'category', row_number() OVER (ORDER BY revenue DESC, category),
        ['category', 'revenue', 'orders', 'avg_item_price'], [category] || [revenue, orders, avg_item_price]::VARCHAR[]
    FROM category_breakdown
    UNION ALL
    SELECT 'region', row_number() OVER (ORDER BY revenue DESC, customer_state),
        ['customer_state', 'orders', 'revenue', 'avg_order_value'],
        [customer_state] || [orders, revenue, avg_order_value]::VARCHAR[]
    FROM region_breakdown
    UNION ALL
    SELECT 'kpi', 1, [metric], [value] FROM kpi_summary
), cells AS (
    SELECT *, field IN ('month', 'latest_month', 'category', 'customer_state') AS is_text
    FROM (SELECT section, position, unnest(fields) AS field, unnest(texts) AS cell FROM records)
)
SELECT section, position::INT - 1 AS position, field,
    if(is_text, NULL, cell)::DOUBLE AS number_value, if(is_text, cell, NULL) AS text_value
FROM cells
