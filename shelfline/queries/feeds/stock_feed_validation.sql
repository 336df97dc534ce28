-- uses: stock_rows
SELECT
    country, sku_id, grass_date,
    CASE
        WHEN NOT regexp_full_match(sku_id, '[0-9]+_[0-9]+') THEN 'bad_key'
        WHEN sales IS NULL OR real_sales IS NULL OR be_stock IS NULL THEN 'missing_value'
        WHEN sales < 0 OR flash_sales < 0 OR be_stock < 0 THEN 'negative_value'
        WHEN NOT regexp_full_match(real_sales, 'x|[0-9]+') THEN 'bad_marker'
        WHEN real_sales = 'x' AND sales > 0 THEN 'sold_while_unavailable'
        WHEN real_sales <> 'x' AND try_cast(real_sales AS DOUBLE) IS DISTINCT FROM sales THEN 'marker_mismatch'
    END AS problem,
    copies
FROM stock_rows
JOIN (SELECT grass_region AS country, sku_id, grass_date, count(*) AS copies FROM daily_stock GROUP BY ALL)
    USING (country, sku_id, grass_date)
WHERE problem IS NOT NULL
