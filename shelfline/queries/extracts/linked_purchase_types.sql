SELECT DISTINCT country, sku_id, purchase_type
FROM supplier_skus
JOIN supplier_master USING (supplier_id)
WHERE make_timestamp(ctime * 1000000)::DATE <= DATE '2024-05-20'
