-- uses: report_positions, days_on_offer
SELECT
    country, sku_id, as_of, sales, spike_limit,
    CASE WHEN sales - spike_limit > 1e-9 THEN 0 ELSE sales END AS organic_sales
FROM report_positions
LEFT JOIN (
    SELECT country, sku_id, as_of, avg(sales) + 2 * stddev_samp(sales) AS spike_limit
    FROM days_on_offer
    WHERE age <= 30
    GROUP BY ALL
) USING (country, sku_id, as_of)
