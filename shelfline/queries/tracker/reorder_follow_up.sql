-- uses: reorder_advice, prepared_chain, order_fulfilment, forecast_cover, stock_history
SELECT
    a.country, a.sku_id, pr_id, order_id,
    (pr_date - as_of)::INTEGER AS lead_time_rop_to_pr,
    (po_date - pr_date)::INTEGER AS lead_time_pr_to_po,
    (inbound_date - po_date)::INTEGER AS lead_time_po_to_inbound,
    (inbound_date - as_of)::INTEGER AS lead_time_rop_to_inbound,
    f.cover AS coverage_at_rop,
    CASE
        WHEN s.be_stock + pr_quantity = 0 THEN 0
        WHEN s.l30d_forecast = 0 THEN if(s.be_stock + pr_quantity > 0, 91, NULL)
        ELSE (s.be_stock + pr_quantity) / s.l30d_forecast
    END AS coverage_at_pr,
    fulfilment
FROM reorder_advice AS a
LEFT JOIN (
    SELECT * FROM prepared_chain
    WHERE pr_status IN (1, 3, 4) AND pr_date BETWEEN DATE '2024-04-22' AND DATE '2024-05-18'
        AND (order_id IS NULL OR po_status IN (1, 2, 3, 5) AND po_date BETWEEN DATE '2024-04-22' AND DATE '2024-05-18')
    QUALIFY row_number() OVER (
        PARTITION BY country, sku_id ORDER BY pr_date, po_date, inbound_date, pr_id, order_id, pr_quantity
    ) = 1
) USING (country, sku_id)
LEFT JOIN order_fulfilment USING (country, sku_id, pr_id, order_id)
LEFT JOIN forecast_cover AS f ON f.country = a.country AND f.sku_id = a.sku_id AND f.grass_date = as_of
LEFT JOIN stock_history AS s ON s.country = a.country AND s.sku_id = a.sku_id AND s.grass_date = pr_date
WHERE as_of = DATE '2024-04-22' AND reorder_recommendation = 'yes'
