-- Each month against the peak month.
-- uses: monthly_trend
SELECT month, strftime(month, '%b %y') AS label, revenue, revenue / nullif(max(revenue) OVER (), 0) AS peak_share,
    CASE WHEN mom_growth_pct >= 0 THEN 'up' WHEN mom_growth_pct < 0 THEN 'down' END AS direction,
    coalesce(replace(format('{:+.1f}%', mom_growth_pct::DECIMAL(38, 1)::DOUBLE), '.0%', '%'), '—') AS growth_text,
    min(month) OVER () AS first_month, max(month) OVER () AS last_month
FROM monthly_trend
