-- Each position with every day up to it on which its SKU could be bought.
-- uses: report_positions, own_stock_rows
SELECT p.country, p.sku_id, p.as_of, s.grass_date, p.as_of - s.grass_date AS age, s.sales
FROM report_positions AS p
JOIN own_stock_rows AS s USING (country, sku_id)
WHERE s.grass_date <= p.as_of AND NOT s.is_out
