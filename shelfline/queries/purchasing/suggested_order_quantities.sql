-- uses: reorder_advice, warehouse_position, sourcing_history, order_line_outcomes
SELECT
    country, sku_id, supplier_id,
    l30d_demand * (reorder_point + 14) + coalesce(reserved_stock, 0) AS target_units,
    greatest(coalesce(be_stock, 0), stock_on_hand, 0) AS stock_units,
    coalesce(undelivered, 0)::BIGINT AS expected_units,
    ceil(target_units - stock_units - expected_units - 1e-9)::BIGINT AS order_units,
    order_units * cogs AS order_cost
FROM reorder_advice
JOIN warehouse_position USING (country, sku_id, as_of)
JOIN (SELECT * FROM sourcing_history WHERE grass_date = DATE '2024-05-19') USING (country, sku_id)
LEFT JOIN (
    SELECT country, sku_id, sum(confirmed_units - received_units) AS undelivered
    FROM order_line_outcomes
    WHERE confirmed_units > received_units AND DATE '2024-05-19' - po_date <= 28
    GROUP BY ALL
) USING (country, sku_id)
WHERE as_of = DATE '2024-05-19' AND reorder_recommendation = 'yes' AND sourcing_status = 0 AND l30d_demand > 0
    AND order_units > 0
