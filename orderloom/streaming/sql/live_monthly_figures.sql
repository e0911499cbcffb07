-- The monthly trend without growth.
-- uses: monthly_trend
SELECT * EXCLUDE (mom_growth_pct) FROM monthly_trend
