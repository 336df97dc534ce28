-- uses: stock_rows, warehouse_rows
SELECT country, sku_id, grass_date, shopid, be_stock, stock_on_hand
FROM stock_rows
JOIN warehouse_rows USING (country, sku_id, grass_date)
WHERE is_out AND contract_type IN ('B2C', 'B2B2C') AND stock_on_hand > 0
