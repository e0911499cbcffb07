-- The ten headline figures as one typed row.
-- uses: sold_orders, repeat_rate, churn_rate, latest_month
SELECT (coalesce(sum(cents), 0) / 100)::DECIMAL(38, 2) AS total_revenue,
    count(*) AS total_orders,
    (SELECT total_customers FROM repeat_rate) AS total_customers,
    (SELECT repeat_rate_pct::DECIMAL(38, 1) FROM repeat_rate) AS repeat_purchase_rate_pct,
    (SELECT churn_rate_pct::DECIMAL(38, 1) FROM churn_rate) AS churn_rate_pct_90d,
    (round(sum(cents) / count(*)) / 100)::DECIMAL(38, 2) AS overall_aov,
    (SELECT month FROM latest_month) AS latest_month,
    (SELECT revenue::DECIMAL(38, 2) FROM latest_month) AS latest_month_revenue,
    (SELECT mom_growth_pct::DECIMAL(38, 1) FROM latest_month) AS latest_month_mom_growth_pct,
    (SELECT active_customers FROM latest_month) AS latest_month_active_customers
FROM sold_orders WHERE purchased IS NOT NULL
