-- uses: purchase_chain, availability_snapshot
SELECT
    table_name, country,
    count(*) AS row_count,
    if(bool_or(has_skus), count(DISTINCT sku_id), NULL) AS sku_count,
    max(day) AS latest_date
FROM (
    SELECT 'daily_stock' AS table_name, grass_region AS country, true AS has_skus, sku_id, grass_date AS day
    FROM daily_stock
    UNION ALL SELECT 'warehouse_daily', grass_region, true, sku_id, grass_date FROM warehouse_daily
    UNION ALL SELECT 'sourcing_daily', grass_region, true, sku_id, grass_date FROM sourcing_daily
    UNION ALL SELECT 'item_profile', grass_region, false, NULL, NULL FROM item_profile
    UNION ALL SELECT 'category_map', country, false, NULL, NULL FROM category_map
    UNION ALL SELECT 'supplier_master', country, false, NULL, NULL FROM supplier_master
    UNION ALL SELECT 'flash_sale_stock', grass_region, false, NULL, NULL FROM flash_sale_stock
    UNION ALL SELECT 'purchase_requests', country, false, NULL, NULL FROM purchase_requests
    UNION ALL SELECT 'purchase_chain', country, true, sku_id, NULL FROM purchase_chain
    UNION ALL SELECT 'availability_snapshot', country, true, sku_id, as_of FROM availability_snapshot
    UNION ALL
    SELECT 'supplier_skus', country, true, sku_id, NULL FROM supplier_skus LEFT JOIN supplier_master USING (supplier_id)
    UNION ALL
    SELECT 'request_lines', country, true, sku_id, NULL FROM request_lines LEFT JOIN purchase_requests ON pr_id = id
    UNION ALL
    SELECT 'purchase_orders', country, false, NULL, NULL
    FROM purchase_orders LEFT JOIN purchase_requests USING (request_id)
    UNION ALL
    SELECT 'receipt_lines', country, true, sku_id, NULL
    FROM receipt_lines
    LEFT JOIN (SELECT DISTINCT order_id, country FROM purchase_orders JOIN purchase_requests USING (request_id))
        USING (order_id)
)
GROUP BY table_name, country
