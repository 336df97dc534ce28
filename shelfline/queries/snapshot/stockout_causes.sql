-- uses: daily_stockout_causes, report_dates
SELECT * EXCLUDE (purchasable_today) FROM daily_stockout_causes SEMI JOIN report_dates USING (as_of)
