-- Matched signals with the tracker's labels of their SKU.
-- uses: signal_to_request, replenishment_tracker
SELECT s.*, supplier_id, supplier_name, cat_cluster, purchase_type
FROM signal_to_request AS s
JOIN replenishment_tracker USING (country, sku_id)
