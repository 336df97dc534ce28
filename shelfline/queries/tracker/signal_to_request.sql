-- uses: first_requests, reorder_signals
SELECT * FROM first_requests SEMI JOIN reorder_signals USING (country, sku_id, reorder_date)
