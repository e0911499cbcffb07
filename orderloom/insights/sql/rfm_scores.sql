-- Scores from each person's rank on the three measures.
-- uses: personal_orders
SELECT person AS customer_unique_id, max(purchased) AS last_purchase, count(*) AS orders, sum(cents) / 100 AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY max(purchased)) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY count(*)) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sum(cents)) - 1) // count(*) OVER ())::INT AS monetary_score
FROM personal_orders GROUP BY person
