-- People with several delivered orders; unidentified accounts count as one person.
-- uses: delivered_orders
SELECT count(nullif(purchases, 1)) AS repeat_customers, count(purchases) AS total_customers,
    round(1000 * repeat_customers / nullif(total_customers, 0)) / 10 AS repeat_rate_pct
FROM (
    SELECT count(*) AS purchases FROM delivered_orders JOIN wh_customers USING (customer_id)
    GROUP BY customer_unique_id
)
