-- Revenue per month and its change on the previous row.
-- uses: sold_lines
SELECT month, current / 100 AS revenue,
    round(1000 * (current - previous) / nullif(previous, 0)) / 10 + 0 AS mom_growth_pct
FROM (
    SELECT month, sum(cents) AS current, lag(sum(cents)) OVER (ORDER BY month NULLS LAST) AS previous
    FROM sold_lines GROUP BY month
)
ORDER BY month NULLS LAST
