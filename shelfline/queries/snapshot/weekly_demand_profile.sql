-- uses: stock_history, report_dates
SELECT
    country, sku_id, as_of,
    list_avg(list_slice(weeks, 7 - 2 * report_number, 14 - 2 * report_number)) AS demand_8w,
    weeks[12] AS demand_w12, weeks[11] AS demand_w11, weeks[10] AS demand_w10, weeks[9] AS demand_w9,
    weeks[8] AS demand_w8, weeks[7] AS demand_w7, weeks[6] AS demand_w6, weeks[5] AS demand_w5,
    weeks[4] AS demand_w4, weeks[3] AS demand_w3, weeks[2] AS demand_w2, weeks[1] AS demand_w1
FROM stock_history
JOIN report_dates ON as_of = grass_date
LEFT JOIN (
    SELECT country, sku_id, list_transform(range(12), lambda k: readings[k]) AS weeks
    FROM (
        SELECT country, sku_id, map_from_entries(list((back, reading))) AS readings
        FROM (
            SELECT country, sku_id, back, avg(sales) FILTER (bound IS NULL OR sales - bound <= 1e-9) AS reading
            FROM (
                SELECT country, sku_id, back, sales, avg(sales) OVER w + 2 * stddev_samp(sales) OVER w AS bound
                FROM (SELECT *, max(grass_date) OVER (PARTITION BY country) - grass_date AS age FROM stock_history)
                JOIN range(12) AS steps(back) ON age BETWEEN 7 * back AND 7 * back + 29
                WHERE real_sales IS DISTINCT FROM 'x'
                WINDOW w AS (PARTITION BY country, sku_id, back)
            )
            GROUP BY ALL
        )
        GROUP BY ALL
    )
) USING (country, sku_id)
