-- Thirteen weeks of own stock.
-- uses: stock_rows
SELECT * FROM stock_rows WHERE contract_type IN ('B2C', 'B2B2C') AND grass_date >= DATE '2024-02-19'
