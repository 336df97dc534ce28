-- uses: flash_sale_days, stock_rows
SELECT
    country, sku_id, sale_date, booked_units,
    max(flash_sales) FILTER (grass_date = sale_date) AS sold_units,
    sold_units / booked_units AS sell_through,
    avg(sales) FILTER (sale_date - grass_date BETWEEN 1 AND 30 AND NOT is_out AND had_a_sale IS NULL) AS baseline_units,
    max(sales) FILTER (grass_date = sale_date) + sold_units - baseline_units AS extra_units,
    count(*) FILTER (grass_date - sale_date BETWEEN 1 AND 7 AND is_out) AS out_days_after
FROM flash_sale_days
LEFT JOIN (
    SELECT * FROM stock_rows
    LEFT JOIN (SELECT country, sku_id, sale_date AS grass_date, true AS had_a_sale FROM flash_sale_days)
        USING (country, sku_id, grass_date)
) USING (country, sku_id)
GROUP BY country, sku_id, sale_date, booked_units
