-- uses: stock_rows
SELECT
    country, shopid,
    date_trunc('week', grass_date)::DATE AS week_start,
    count(*) AS sku_days,
    count(*) FILTER (is_out) AS out_days,
    count(*) FILTER (NOT is_out) / count(*) AS availability,
    coalesce(sum(sales), 0) + coalesce(sum(flash_sales), 0) AS units
FROM stock_rows
GROUP BY ALL
