-- What one load records about its export, apart from the rows that it leaves stored.
-- uses: load_report, reject_audit
SELECT table_name, unnest(['raw_rows', 'clean_rows', 'key_violations']) AS measure,
    unnest([raw_rows, clean_rows, key_violations]) AS row_count
FROM load_report
UNION ALL SELECT table_name, 'dropped_' || reason, rejected_rows FROM reject_audit
