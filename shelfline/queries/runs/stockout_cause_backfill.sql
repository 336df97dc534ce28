-- uses: daily_stockout_causes
SELECT
    country, as_of,
    count(*) AS skus,
    count(*) FILTER (purchasable_today = 'y') AS purchasable_skus,
    sum(COLUMNS(['stock_sync_issue', 'oos_recent_no_pr', 'pr_but_no_po', 'po_but_no_stock', 'oos_long_no_pr']))::BIGINT
FROM daily_stockout_causes
WHERE as_of <= DATE '2024-05-19'
GROUP BY country, as_of
