-- Each state's revenue on a full calendar of months.
-- uses: sold_orders
WITH sales AS (
    SELECT customer_state, month, sum(cents) AS cents FROM sold_orders
    WHERE customer_state IS NOT NULL AND month IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT DISTINCT customer_state,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM sales))::DATE AS month
    FROM sales
), filled AS (
    SELECT customer_state, month, coalesce(cents, 0) AS cents FROM grid LEFT JOIN sales USING (customer_state, month)
)
SELECT customer_state, month, cents / 100 AS revenue,
    CASE WHEN row_number() OVER months > 2 THEN round(sum(cents) OVER (months ROWS 2 PRECEDING) / 3) / 100 END
        AS avg_3_months,
    round(1000 * (cents - lag(cents, 12) OVER months) / nullif(lag(cents, 12) OVER months, 0)) / 10 + 0
        AS yoy_growth_pct
FROM filled WINDOW months AS (PARTITION BY customer_state ORDER BY month)
