-- uses: stock_history
SELECT
    country, sku_id,
    grass_date AS oos_date,
    previous_date,
    (row_number() OVER (PARTITION BY country, sku_id ORDER BY grass_date))::INTEGER AS onset_number
FROM (
    SELECT *, lag(grass_date) OVER w AS previous_date, lag(real_sales) OVER w AS previous_marker
    FROM stock_history
    WHERE grass_date >= DATE '2024-04-22'
    WINDOW w AS (PARTITION BY country, sku_id ORDER BY grass_date)
)
WHERE real_sales = 'x' AND previous_marker NOT IN ('', 'x')
