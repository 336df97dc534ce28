-- Smoothing in closed form: each later sale multiplies a sale's weight by 0.9.
-- uses: stock_rows
WITH periods AS (
    SELECT country, sku_id, sales, row_number() OVER (PARTITION BY country, sku_id ORDER BY grass_date) AS period
    FROM stock_rows
    WHERE NOT is_out AND sales IS NOT NULL
)
SELECT
    country, sku_id, periods,
    count(sales) AS sale_periods,
    sum(weight * sales) AS smoothed_size,
    sum(weight * wait) AS smoothed_wait,
    coalesce(smoothed_size / smoothed_wait, 0) AS daily_forecast
FROM (SELECT country, sku_id, count(*) AS periods FROM periods GROUP BY ALL)
LEFT JOIN (
    SELECT
        country, sku_id, sales,
        period - lag(period, 1, 0) OVER w AS wait,
        if(row_number() OVER w = 1, 1, 0.1)
            * pow(0.9, count(*) OVER (PARTITION BY country, sku_id) - row_number() OVER w)
            AS weight
    FROM periods
    WHERE sales > 0
    WINDOW w AS (PARTITION BY country, sku_id ORDER BY period)
) USING (country, sku_id)
GROUP BY country, sku_id, periods
