-- uses: stock_rows, warehouse_rows, country_receipts
SELECT
    country, sku_id, grass_date, opening_units,
    stock_on_hand AS closing_units,
    coalesce(received, 0)::BIGINT AS received_units,
    sales + coalesce(flash_sales, 0) AS sold_units,
    closing_units - opening_units - received_units + sold_units AS unexplained_units
FROM stock_rows
JOIN warehouse_rows USING (country, sku_id, grass_date)
JOIN (SELECT country, sku_id, grass_date + 1 AS grass_date, stock_on_hand AS opening_units FROM warehouse_rows)
    USING (country, sku_id, grass_date)
LEFT JOIN (SELECT country, sku_id, grass_date, sum(quantity) AS received FROM country_receipts GROUP BY ALL)
    USING (country, sku_id, grass_date)
WHERE abs(unexplained_units) > 1e-9
