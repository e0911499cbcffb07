-- Each person's month set against their calendar month before.
-- uses: sold_orders
WITH spending AS (
    SELECT person, month, sum(cents) AS cents, min(month) OVER (PARTITION BY person) AS debut
    FROM sold_orders WHERE month IS NOT NULL GROUP BY person, month
), compared AS (
    SELECT coalesce(now.person, earlier.person) AS person, now.debut, now.cents, earlier.cents AS earlier_cents,
        coalesce(now.month, earlier.month + INTERVAL 1 MONTH)::DATE AS month
    FROM spending now FULL JOIN spending earlier
        ON now.person IS NOT DISTINCT FROM earlier.person AND now.month = earlier.month + INTERVAL 1 MONTH
)
SELECT month,
    CASE WHEN person IS NULL THEN 'unidentified' WHEN cents IS NULL THEN 'lapsed' WHEN month = debut THEN 'new'
        WHEN earlier_cents IS NULL THEN 'reactivated' WHEN cents > earlier_cents THEN 'expanded'
        WHEN cents < earlier_cents THEN 'contracted' ELSE 'steady' END AS movement,
    count(person) AS customers, sum(coalesce(cents, 0) - coalesce(earlier_cents, 0)) / 100 AS revenue_change
FROM compared WHERE month <= (SELECT max(month) FROM spending)
GROUP BY ALL
