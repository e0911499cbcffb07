-- The Kaplan-Meier estimate of the days from a person's first order to their second.
-- uses: personal_orders
WITH people AS (
    SELECT list(purchased::DATE ORDER BY purchased) AS dates, len(dates) > 1 AS came_back,
        (coalesce(dates[2], (SELECT max(purchased)::DATE FROM personal_orders)) - dates[1])::INT AS days
    FROM personal_orders GROUP BY person
), steps AS (
    SELECT days, (SELECT count(*) FROM people other WHERE other.days >= people.days) AS waiting,
        count(*) FILTER (came_back) AS returned
    FROM people GROUP BY days
)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS returned_share FROM steps
