-- uses: stock_rows, warehouse_rows, report_dates, run_countries
SELECT
    country, as_of,
    NOT EXISTS (
        SELECT 1 FROM stock_rows AS s JOIN warehouse_rows USING (country, sku_id, grass_date)
        WHERE s.country = c.country AND s.grass_date = as_of AND s.contract_type IN ('B2C', 'B2B2C')
    ) AS is_empty,
    (SELECT max(grass_date) FROM stock_rows AS s WHERE s.country = c.country) AS latest_stock_date
FROM (SELECT country FROM run_countries UNION SELECT country FROM stock_rows) AS c, report_dates
