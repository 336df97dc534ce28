-- uses: stock_rows
SELECT
    country, sku_id, grass_date, real_sales, be_stock, l30d_forecast,
    min(grass_date) OVER w AS first_date,
    max(if(is_out, NULL, grass_date)) OVER w AS last_purchasable_date
FROM stock_rows
WINDOW w AS (PARTITION BY country, sku_id)
QUALIFY grass_date = max(grass_date) OVER w
