-- The stock feed, each row once.
SELECT DISTINCT
    grass_region AS country, sku_id, grass_date, contract_type, category, shopid, real_sales, loaded_at,
    if(isnan(sales), NULL, sales) AS sales,
    if(isnan(flash_sales), NULL, flash_sales) AS flash_sales,
    if(isnan(be_stock), NULL, be_stock) AS be_stock,
    if(isnan(l30d_forecast), NULL, l30d_forecast) AS l30d_forecast,
    real_sales IS NOT DISTINCT FROM 'x' AS is_out
FROM daily_stock
