-- uses: stock_rows, warehouse_rows
SELECT
    country, category,
    date_trunc('month', grass_date)::DATE AS month_start,
    sum(worth) / count(DISTINCT grass_date) AS mean_stock_value,
    sum(cost) AS cost_of_sales,
    sum(worth) / nullif(sum(cost), 0) AS days_of_inventory,
    coalesce(sum(worth) FILTER (color IN ('Red', 'Black', 'Grey')), 0) / nullif(sum(worth), 0) AS slow_share
FROM (
    SELECT
        *,
        cogs * if(stock_on_hand > 0, stock_on_hand, 0) AS worth,
        cogs * (if(sales > 0, sales, 0) + if(flash_sales > 0, flash_sales, 0)) AS cost
    FROM stock_rows
    JOIN warehouse_rows USING (country, sku_id, grass_date)
    WHERE cogs IS NOT NULL AND stock_on_hand IS NOT NULL
)
GROUP BY ALL
