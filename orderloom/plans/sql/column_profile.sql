-- Rows, missing values and characters in each column of each export.
-- uses: exported_customers, exported_sellers, exported_products, exported_orders, exported_items
WITH columns_by_table (table_name, profiles) AS (
    SELECT 'customers', [*COLUMNS(*)] FROM (SELECT list(COLUMNS(*)) FROM exported_customers)
    UNION ALL SELECT 'sellers', [*COLUMNS(*)] FROM (SELECT list(COLUMNS(*)) FROM exported_sellers)
    UNION ALL SELECT 'products', [*COLUMNS(*)] FROM (SELECT list(COLUMNS('^product')) FROM exported_products)
    UNION ALL SELECT 'orders', [*COLUMNS(*)] FROM (SELECT list(COLUMNS(*)) FROM exported_orders)
    UNION ALL SELECT 'order_items', [*COLUMNS(*)] FROM (SELECT list(COLUMNS(*)) FROM exported_items)
), headers AS (
    SELECT table_name AS export_name, column_name,
        row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position)::INT AS position
    FROM information_schema.columns WHERE column_name <> 'line_no'
)
SELECT table_name, column_name, position, len(cells) AS row_count, len(cells) - list_count(cells) AS null_count,
    coalesce(list_sum([length(cell) FOR cell IN cells]), 0)::BIGINT AS total_chars
FROM (
    SELECT table_name, column_name, position, coalesce(profiles[position], []) AS cells
    FROM columns_by_table JOIN headers ON export_name = table_name || '_raw'
)
