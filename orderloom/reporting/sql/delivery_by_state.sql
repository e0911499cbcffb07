-- Mean actual and promised delivery days per state.
-- uses: delivery_facts
SELECT customer_state,
    round(avg(round(actual_days * 86400e6)::BIGINT) / 8640e6) / 10 + 0 AS avg_actual_delivery_days,
    round(avg(round(promised_days * 86400e6)::BIGINT) / 8640e6) / 10 + 0 AS avg_promised_delivery_days
FROM delivery_facts JOIN wh_customers USING (customer_id)
GROUP BY ALL ORDER BY 2 DESC NULLS FIRST, 1 NULLS LAST
