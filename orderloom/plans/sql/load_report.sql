-- Raw, clean and loaded rows per table; any key violation refuses the whole load.
-- uses: row_counts, check_primary_keys, check_foreign_keys
WITH violations AS (
    SELECT table_name, null_keys + surplus_rows AS key_violations FROM check_primary_keys WHERE stage = 'clean'
    UNION ALL SELECT 'order_items', sum(orphan_rows)::BIGINT FROM check_foreign_keys WHERE stage = 'clean'
)
SELECT table_name, max(row_count) FILTER (stage = 'raw') AS raw_rows,
    max(row_count) FILTER (stage = 'clean') AS clean_rows, key_violations,
    CASE WHEN (SELECT sum(key_violations) FROM violations) = 0 THEN clean_rows END AS loaded_rows
FROM row_counts JOIN violations USING (table_name)
GROUP BY table_name, key_violations
