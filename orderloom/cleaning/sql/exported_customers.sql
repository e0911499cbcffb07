-- The customer export with null for its missing-value markers.
-- uses: missing_markers
SELECT CASE WHEN COLUMNS(*) NOT IN (FROM missing_markers) THEN COLUMNS(*) END FROM customers_raw
