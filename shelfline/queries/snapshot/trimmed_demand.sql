-- uses: report_positions, days_on_offer
SELECT
    country, sku_id, as_of,
    count(o.sales) AS observed_days,
    max(o.bound) AS spike_limit,
    count(*) FILTER (o.sales - o.bound > 1e-9) AS spike_days,
    avg(o.sales) FILTER (o.bound IS NULL OR o.sales - o.bound <= 1e-9) AS l30d_demand
FROM report_positions
LEFT JOIN (
    SELECT *, avg(sales) OVER w + 2 * stddev_samp(sales) OVER w AS bound
    FROM days_on_offer
    WHERE age <= 29
    WINDOW w AS (PARTITION BY country, sku_id, as_of)
) AS o USING (country, sku_id, as_of)
GROUP BY country, sku_id, as_of
