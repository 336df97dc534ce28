SELECT
    grass_region AS country,
    itemid || '_' || modelid AS sku_id,
    make_timestamp(start_time * 1000000)::DATE AS sale_date,
    sum(stock) AS booked_units
FROM flash_sale_stock
WHERE stock > 0 AND NOT isnan(stock) AND start_time > 0 AND modelid IS NOT NULL AND sale_date <= DATE '2024-05-19'
GROUP BY ALL
