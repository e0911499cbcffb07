-- The product export with null for its missing-value markers.
-- uses: missing_markers
SELECT line_no, CASE WHEN COLUMNS('^product') NOT IN (FROM missing_markers) THEN COLUMNS('^product') END
FROM products_raw
