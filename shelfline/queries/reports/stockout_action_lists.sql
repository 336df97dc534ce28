-- uses: printable_snapshot, availability_states
SELECT
    country, sku_id,
    state AS report,
    as_of AS report_date,
    cat_cluster, category, shopid, shop_name, supplier_id, supplier_name, merchandiser, brand, item_name, model_name,
    purchase_type, stock_on_hand, organic_sales, be_stock,
    if(ends_with(state, 'no_pr'), last_purchasable_date, NULL) AS last_purchasable_date,
    if(ends_with(state, 'no_pr'), cancelled_pr_po, NULL) AS cancelled_pr_po,
    if(ends_with(state, 'no_pr'), slow_colour_last_week, NULL) AS slow_colour_last_week,
    if(state = 'pr_but_no_po', pr_creation_date, NULL) AS pr_creation_date,
    if(state = 'pr_but_no_po', last_pr_id, NULL) AS last_pr_id,
    if(state = 'po_but_no_stock', po_creation_date, NULL) AS po_creation_date,
    if(state = 'po_but_no_stock', last_order_id, NULL) AS last_order_id
FROM printable_snapshot
JOIN availability_states USING (country, sku_id, as_of)
WHERE as_of = DATE '2024-05-19' AND state NOT IN ('purchasable', 'others')
