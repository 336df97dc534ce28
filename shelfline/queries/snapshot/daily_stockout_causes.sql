-- The cause flags on every day that has sourcing history.
-- uses: daily_purchasable_status, sourcing_history, warehouse_rows, prepared_chain
SELECT
    country, sku_id, as_of, purchasable_today,
    if(is_out AND on_hand > 0, 1, 0) AS stock_sync_issue,
    if(is_out AND on_hand = 0 AND NOT requested AND NOT ordered AND days_since_purchasable BETWEEN 0 AND 14, 1, 0)
        AS oos_recent_no_pr,
    if(is_out AND on_hand = 0 AND requested AND NOT ordered, 1, 0) AS pr_but_no_po,
    if(is_out AND on_hand = 0 AND ordered, 1, 0) AS po_but_no_stock,
    if(is_out AND on_hand = 0 AND NOT requested AND NOT ordered AND days_since_purchasable > 14, 1, 0)
        AS oos_long_no_pr
FROM (
    SELECT
        p.*,
        s.sourcing_status = 0 AND purchasable_today = 'n' AS is_out,
        coalesce(w.stock_on_hand, 0) AS on_hand,
        count(*) FILTER (
            pr_status IN (1, 3, 4) AND pr_date BETWEEN as_of - 14 AND as_of AND coalesce(po_date > as_of, true)
        ) > 0 AS requested,
        count(*) FILTER (
            po_status IN (1, 2, 3, 5) AND po_date BETWEEN as_of - 14 AND as_of AND coalesce(inbound_date > as_of, true)
        ) > 0 AS ordered
    FROM daily_purchasable_status AS p
    JOIN sourcing_history AS s ON s.country = p.country AND s.sku_id = p.sku_id AND s.grass_date = as_of
    LEFT JOIN warehouse_rows AS w ON w.country = p.country AND w.sku_id = p.sku_id AND w.grass_date = as_of
    LEFT JOIN prepared_chain AS c ON c.country = p.country AND c.sku_id = p.sku_id
    WHERE s.sourcing_status IS NOT NULL
    GROUP BY ALL
)
