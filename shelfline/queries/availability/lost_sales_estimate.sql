-- uses: stock_rows, sku_catalog
SELECT
    country, sku_id,
    count(*) AS out_days,
    count(expected) AS estimated_days,
    sum(expected) AS lost_units,
    sum(expected) * any_value(item_price) AS lost_revenue
FROM (
    SELECT o.country, o.sku_id, o.grass_date, avg(s.sales) AS expected
    FROM stock_rows AS o
    LEFT JOIN (SELECT * FROM stock_rows WHERE NOT is_out) AS s
        ON s.country = o.country AND s.sku_id = o.sku_id AND s.grass_date BETWEEN o.grass_date - 30 AND o.grass_date - 1
    WHERE o.is_out
    GROUP BY ALL
)
LEFT JOIN sku_catalog USING (country, sku_id)
GROUP BY country, sku_id
