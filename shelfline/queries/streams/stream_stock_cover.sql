-- uses: stock_rows
WITH
own AS (
    SELECT *, max(grass_date) OVER (PARTITION BY country, sku_id) - grass_date AS age
    FROM stock_rows
    WHERE contract_type IN ('B2C', 'B2B2C')
),
kept AS (
    SELECT * FROM own
    WHERE age <= 29 AND NOT is_out
    WINDOW w AS (PARTITION BY country, sku_id)
    QUALIFY coalesce(sales - (avg(sales) OVER w + 2 * stddev_samp(sales) OVER w) <= 1e-9, true)
)
SELECT
    country, sku_id, grass_date, be_stock, l30d_demand,
    CASE
        WHEN be_stock = 0 THEN 0
        WHEN l30d_demand = 0 THEN if(be_stock > 0, 91, NULL)
        ELSE be_stock / l30d_demand
    END AS coverage
FROM own
LEFT JOIN (SELECT country, sku_id, avg(sales) AS l30d_demand FROM kept GROUP BY ALL) USING (country, sku_id)
WHERE age = 0
