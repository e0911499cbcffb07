-- The five headline cards.
-- uses: headline_figures
SELECT unnest([1, 2, 3, 4, 5]) AS position,
    unnest(['Total Revenue (24mo)', 'Repeat Purchase Rate', '90-Day Churn (proxy)', 'Overall AOV',
        strftime(latest_month, '%b %y Revenue')]) AS label,
    unnest([
        format('${:,}', round(total_revenue)::BIGINT),
        replace(repeat_purchase_rate_pct || '%', '.0%', '%'),
        replace(churn_rate_pct_90d || '%', '.0%', '%'),
        format('${:,.2f}', overall_aov::DOUBLE),
        format('${:,}', round(latest_month_revenue)::BIGINT)
    ]) AS value,
    unnest([NULL, 'up', 'down', NULL, CASE WHEN growth >= 0 THEN 'up' WHEN growth < 0 THEN 'down' END]) AS direction,
    unnest([NULL, 'of customers buy again', 'of eligible base inactive', NULL,
        replace(format('{:+.1f}% vs prior month', growth), '.0%', '%')]) AS note
FROM (SELECT *, latest_month_mom_growth_pct::DOUBLE AS growth FROM headline_figures)
