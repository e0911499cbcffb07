-- Null and repeated primary keys.
-- uses: primary_key_lists
SELECT stage, table_name,
    len(keys) - list_count(keys) AS null_keys,
    coalesce(len([n FOR n IN map_values(list_histogram(keys)) IF n > 1]), 0) AS repeated_keys,
    list_count(keys) - list_unique(keys)::BIGINT AS surplus_rows,
    null_keys + surplus_rows = 0 AS passed
FROM primary_key_lists
