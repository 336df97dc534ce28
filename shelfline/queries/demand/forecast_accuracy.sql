-- uses: stock_rows
SELECT
    country, category,
    date_trunc('week', grass_date)::DATE AS week_start,
    count(*) AS cases,
    avg(l30d_forecast) AS mean_forecast,
    avg(actual) AS mean_actual,
    avg(abs(l30d_forecast - actual)) AS mean_abs_error,
    sum(abs(l30d_forecast - actual)) / nullif(sum(abs(actual)), 0) AS weighted_error
FROM (
    SELECT f.country, f.sku_id, f.grass_date, f.category, f.l30d_forecast, avg(s.sales) AS actual
    FROM stock_rows AS f
    JOIN stock_rows AS s USING (country, sku_id)
    WHERE s.grass_date BETWEEN f.grass_date + 1 AND f.grass_date + 7 AND NOT s.is_out AND s.sales IS NOT NULL
        AND f.l30d_forecast IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
