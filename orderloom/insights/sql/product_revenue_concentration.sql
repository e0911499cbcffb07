-- All sold products ranked, with running totals.
-- uses: product_totals
SELECT product_id, row_number() OVER ranked AS position, cents / 100 AS revenue,
    sum(cents) OVER ranked / 100 AS cumulative_revenue,
    sum(cents) OVER ranked / nullif(sum(cents) OVER (), 0) AS cumulative_share
FROM product_totals WINDOW ranked AS (ORDER BY cents DESC, product_id)
