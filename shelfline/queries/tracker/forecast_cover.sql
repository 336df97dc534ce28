-- The days of cover against the upstream forecast, on every day of the history.
-- uses: stock_history
SELECT
    country, sku_id, grass_date,
    CASE
        WHEN be_stock = 0 THEN 0
        WHEN l30d_forecast = 0 THEN if(be_stock > 0, 91, NULL)
        ELSE be_stock / l30d_forecast
    END AS cover
FROM stock_history
