-- uses: stock_rows, sku_catalog
SELECT
    date_trunc('week', grass_date)::DATE AS week_start,
    (3 - grouping(country) - grouping(cat_cluster) - grouping(category))::INTEGER AS level_number,
    country, cat_cluster, category,
    count(*) AS sku_days,
    count(*) FILTER (is_out) AS out_days,
    count(DISTINCT (country, sku_id)) AS skus,
    count(*) FILTER (NOT is_out) / count(*) AS availability
FROM stock_rows
LEFT JOIN sku_catalog USING (country, sku_id)
GROUP BY week_start, ROLLUP (country, cat_cluster, category)
