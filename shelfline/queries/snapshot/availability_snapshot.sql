-- uses: reorder_advice, report_positions, sourcing_history, purchasable_status, warehouse_position
-- uses: purchase_day_gaps, weekly_demand_profile, organic_day_sales, stockout_causes, latest_purchase_documents
-- uses: purchase_progress_flags, sku_catalog, sku_purchase_types, sku_brands
SELECT
    country, sku_id, as_of,
    nullif(nullif(cat_cluster, ''), 'n.a.') AS cat_cluster,
    nullif(nullif(category, ''), 'n.a.') AS category,
    shopid,
    nullif(nullif(shop_name, ''), 'n.a.') AS shop_name,
    supplier_id,
    nullif(nullif(supplier_name, ''), 'n.a.') AS supplier_name,
    nullif(nullif(merchandiser, ''), 'n.a.') AS merchandiser,
    nullif(nullif(brand, ''), 'n.a.') AS brand,
    nullif(nullif(item_name, ''), 'n.a.') AS item_name,
    nullif(nullif(model_name, ''), 'n.a.') AS model_name,
    nullif(nullif(purchase_type, ''), 'n.a.') AS purchase_type,
    sourcing_status,
    round_even(item_price * 100, 0) / 100 AS item_price,
    round_even(cogs * 100, 0) / 100 AS cogs,
    purchasable_today, last_purchasable_date, days_since_purchasable,
    a.be_stock, stock_on_hand, reserved_stock, sellable_stock, incoming_stock,
    pr_creation_date, last_pr_id, po_creation_date, last_order_id, last_rejected_date, last_inbound_date,
    days_pr_to_oos, days_pr_to_po, days_since_pr, days_since_po,
    coalesce(pr_generated, 'n') AS pr_generated,
    coalesce(po_generated, 'n') AS po_generated,
    coalesce(pr_in_progress, 'n') AS pr_in_progress,
    coalesce(po_in_progress, 'n') AS po_in_progress,
    coalesce(cancelled_pr_po, 'no') AS cancelled_pr_po,
    round_even(a.avg_lead_time, 0) AS avg_lead_time,
    round_even(a.stddev_lead_time, 0) AS stddev_lead_time,
    3 AS internal_lead_time,
    round_even(volatility, 0) AS volatility,
    round_even(safety_stock, 0) AS safety_stock,
    round_even(reorder_point, 0) AS reorder_point,
    round_even(l30d_demand * 100, 0) / 100 AS l30d_demand,
    round_even(coverage, 0) AS coverage,
    reorder_recommendation, previous_recommendation,
    round_even(COLUMNS('^demand_.*') * 100, 0) / 100,
    organic_sales, stock_sync_issue, oos_recent_no_pr, pr_but_no_po, po_but_no_stock, oos_long_no_pr,
    slow_colour_last_week
FROM reorder_advice AS a
JOIN report_positions USING (country, sku_id, as_of)
JOIN sourcing_history USING (country, sku_id, grass_date)
LEFT JOIN purchasable_status USING (country, sku_id, as_of)
LEFT JOIN warehouse_position USING (country, sku_id, as_of)
LEFT JOIN purchase_day_gaps USING (country, sku_id, as_of)
LEFT JOIN weekly_demand_profile USING (country, sku_id, as_of)
LEFT JOIN organic_day_sales USING (country, sku_id, as_of)
LEFT JOIN stockout_causes USING (country, sku_id, as_of)
LEFT JOIN latest_purchase_documents USING (country, sku_id, as_of)
LEFT JOIN purchase_progress_flags USING (country, sku_id, as_of)
LEFT JOIN sku_catalog USING (country, sku_id)
LEFT JOIN sku_purchase_types USING (country, sku_id)
LEFT JOIN sku_brands USING (country, sku_id)
