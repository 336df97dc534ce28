-- uses: report_positions, days_on_offer
SELECT
    country, sku_id, as_of,
    count(o.age) AS purchasable_days,
    avg(o.sales) AS mean_sales,
    stddev_samp(o.sales) AS stddev_sales,
    CASE
        WHEN purchasable_days = 0 THEN NULL
        WHEN coalesce(stddev_sales, 0) = 0 THEN 0
        WHEN mean_sales = 0 THEN 7
        ELSE least(stddev_sales / mean_sales, 7)
    END AS volatility
FROM report_positions
LEFT JOIN (SELECT * FROM days_on_offer WHERE age <= 84) AS o USING (country, sku_id, as_of)
GROUP BY country, sku_id, as_of
