-- The figures of two successive loads; a refused one leaves the stored rows as they were.
-- uses: load_figures, load_report, next_load_figures, next_load_report
SELECT 1 AS load_number, * FROM load_figures
UNION ALL SELECT 2, * FROM next_load_figures
UNION ALL SELECT 1, table_name, 'stored_rows', coalesce(loaded_rows, 0) FROM load_report
UNION ALL SELECT 2, table_name, 'stored_rows', coalesce(later.loaded_rows, earlier.loaded_rows, 0)
FROM next_load_report later JOIN load_report earlier USING (table_name)
