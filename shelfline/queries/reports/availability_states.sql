-- The state of each snapshot row in one word.
-- uses: availability_snapshot
SELECT
    country, sku_id, as_of,
    CASE
        WHEN purchasable_today = 'y' THEN 'purchasable'
        WHEN stock_sync_issue = 1 THEN 'stock_sync_issue'
        WHEN oos_recent_no_pr = 1 THEN 'oos_recent_no_pr'
        WHEN pr_but_no_po = 1 THEN 'pr_but_no_po'
        WHEN po_but_no_stock = 1 THEN 'po_but_no_stock'
        WHEN oos_long_no_pr = 1 THEN 'oos_long_no_pr'
        ELSE 'others'
    END AS state
FROM availability_snapshot
