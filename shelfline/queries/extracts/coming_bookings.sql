SELECT
    grass_region AS country,
    itemid || '_' || modelid AS sku_id,
    make_timestamp(start_time * 1000000)::DATE AS start_date,
    if(isnan(stock), NULL, stock) AS stock
FROM flash_sale_stock
WHERE modelid IS NOT NULL AND start_date > DATE '2024-05-20'
