-- The keys whose cleaned rows differ between two exports, with the columns whose sets of values differ.
-- uses: clean_cells, next_clean_cells
WITH sides AS (SELECT true AS is_old, * FROM clean_cells UNION ALL SELECT false, * FROM next_clean_cells),
copies AS (
    SELECT table_name, row_id, order_item_id, cells, count(*) FILTER (is_old) AS olds, count(*) - olds AS news
    FROM sides GROUP BY table_name, row_id, order_item_id, cells
),
changed AS (
    SELECT table_name, row_id, order_item_id, sum(olds)::BIGINT AS old_rows, sum(news)::BIGINT AS new_rows
    FROM copies GROUP BY ALL HAVING bool_or(olds <> news)
),
one_sided AS (
    SELECT table_name, row_id, order_item_id, cell
    FROM (SELECT * EXCLUDE (cells), unnest(map_entries(cells)) AS cell FROM sides)
    GROUP BY ALL HAVING count(DISTINCT is_old) = 1
),
listed AS (
    SELECT table_name, row_id, order_item_id, array_to_string(list_sort(list(DISTINCT cell.key)), ',') AS names
    FROM one_sided GROUP BY table_name, row_id, order_item_id
)
SELECT c.table_name, c.row_id, c.order_item_id,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'altered' END AS change,
    old_rows, new_rows, CASE WHEN old_rows > 0 AND new_rows > 0 THEN coalesce(names, '') END AS changed_columns
FROM changed c LEFT JOIN listed l ON c.table_name = l.table_name
    AND c.row_id IS NOT DISTINCT FROM l.row_id AND c.order_item_id IS NOT DISTINCT FROM l.order_item_id
