-- The warehouse feed, each row once.
SELECT DISTINCT
    grass_region AS country, sku_id, grass_date, color,
    if(isnan(cogs), NULL, cogs) AS cogs,
    if(isnan(stock_on_hand), NULL, stock_on_hand) AS stock_on_hand
FROM warehouse_daily
