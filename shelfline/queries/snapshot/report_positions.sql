-- The own-stock rows of the report dates.
-- uses: own_stock_rows, report_dates
SELECT * FROM own_stock_rows JOIN report_dates ON as_of = grass_date
