-- Active people and revenue by first month and months since.
-- uses: personal_orders
WITH people AS (
    SELECT person, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM personal_orders GROUP BY person
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
    count(DISTINCT person) AS active_customers, sum(cents) / 100 AS revenue,
    round(1000 * active_customers / cohort_size) / 10 AS retention_pct
FROM personal_orders JOIN people USING (person)
GROUP BY cohort_month, months_since, cohort_size
