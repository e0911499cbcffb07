-- Summary statistics of cleaned price and freight.
-- uses: clean_order_items
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT unnest(['price', 'freight_value']) AS column_name, unnest([price, freight_value]) AS x FROM clean_order_items
    UNION ALL SELECT unnest(['price', 'freight_value']), NULL
)
GROUP BY column_name
