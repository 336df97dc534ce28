-- uses: daily_purchasable_status, report_dates
SELECT * FROM daily_purchasable_status SEMI JOIN report_dates USING (as_of)
