-- uses: tracked_sku_status, availability_snapshot, reorder_follow_up
SELECT
    country, sku_id, cat_cluster, category, shopid, shop_name, supplier_id, supplier_name, merchandiser, brand,
    item_name, model_name, purchase_type, reorder_recommendation, be_stock, coverage, reorder_point,
    t.avg_lead_time, t.cogs, purchasable, forecast_yesterday, t.item_price, rop_to_oos, previous_date_oos,
    total_90d_sales, t.cancelled_pr_po,
    lead_time_rop_to_pr, lead_time_pr_to_po, lead_time_po_to_inbound, lead_time_rop_to_inbound,
    coverage_at_rop, coverage_at_pr, fulfilment
FROM tracked_sku_status AS t
JOIN availability_snapshot USING (country, sku_id)
LEFT JOIN reorder_follow_up USING (country, sku_id)
WHERE as_of = DATE '2024-04-22'
