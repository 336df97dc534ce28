-- For each day of a tracked SKU's panel, the first live request from that day on.
-- uses: reorder_panel, tracked_sku_status, prepared_chain, forecast_cover
SELECT
    m.*,
    (pr_date - reorder_date)::INTEGER AS lead_time_rop_to_pr,
    r.cover AS coverage_at_rop,
    p.cover AS coverage_at_pr
FROM (
    SELECT country, sku_id, reorder_date, pr_date, po_date, inbound_date, pr_id, order_id, inbound_id
    FROM reorder_panel
    JOIN tracked_sku_status USING (country, sku_id)
    JOIN prepared_chain USING (country, sku_id)
    WHERE reorder_recommendation = 'yes' AND pr_status IN (1, 3, 4) AND (po_status IS NULL OR po_status IN (1, 2, 3, 5))
        AND pr_date BETWEEN reorder_date AND DATE '2024-05-18'
    QUALIFY row_number() OVER (
        PARTITION BY country, sku_id, reorder_date ORDER BY pr_date, po_date, inbound_date, pr_id, order_id, inbound_id
    ) = 1
) AS m
LEFT JOIN forecast_cover AS r ON r.country = m.country AND r.sku_id = m.sku_id AND r.grass_date = reorder_date
LEFT JOIN forecast_cover AS p ON p.country = m.country AND p.sku_id = m.sku_id AND p.grass_date = pr_date
