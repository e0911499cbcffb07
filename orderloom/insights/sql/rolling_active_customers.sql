-- Distinct buyers in each trailing window, counted afresh for every day.
-- uses: personal_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(purchased::DATE), max(purchased::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM personal_orders
)
SELECT day, count(DISTINCT person) FILTER (purchased::DATE = day) AS active_1d,
    count(DISTINCT person) FILTER (purchased::DATE > day - 30) AS active_30d, count(DISTINCT person) AS active_90d
FROM calendar LEFT JOIN personal_orders ON purchased::DATE BETWEEN day - 89 AND day
GROUP BY day
