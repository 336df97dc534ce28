-- uses: reorder_panel, stock_history
SELECT
    country, reorder_recommendation, in_progress,
    count(*) AS cases,
    count(days) AS ran_out,
    count(days) / count(*) AS stockout_rate,
    avg(days) AS mean_days_to_stockout
FROM (
    SELECT
        p.*,
        (
            SELECT min(o.grass_date) FROM stock_history AS o
            WHERE o.country = p.country AND o.sku_id = p.sku_id AND o.real_sales = 'x'
                AND o.grass_date BETWEEN p.reorder_date + 1 AND p.reorder_date + 14
        ) - p.reorder_date AS days
    FROM reorder_panel AS p
    JOIN stock_history AS s ON s.country = p.country AND s.sku_id = p.sku_id AND s.grass_date = p.reorder_date
    WHERE p.reorder_date <= DATE '2024-05-05' AND s.real_sales IS DISTINCT FROM 'x'
)
GROUP BY ALL
