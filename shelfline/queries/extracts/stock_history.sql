-- uses: own_stock_rows, sourcing_history, sku_brands
SELECT
    country, sku_id, grass_date, contract_type, category, shopid, sales, real_sales, flash_sales, be_stock,
    l30d_forecast, brand
FROM own_stock_rows
JOIN (SELECT country, max(grass_date) AS cutoff FROM sourcing_history GROUP BY country) USING (country)
LEFT JOIN sku_brands USING (country, sku_id)
WHERE grass_date <= cutoff
