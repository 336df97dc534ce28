-- uses: trimmed_demand, warehouse_position, order_line_outcomes
SELECT * EXCLUDE (cogs), surplus_units * cogs AS surplus_cost
FROM (
    SELECT
        country, sku_id, order_id, po_date, needed_units, supply_units, cogs,
        least(
            supply_units,
            sum(supply_units) OVER (PARTITION BY country, sku_id ORDER BY po_date NULLS FIRST, order_id) - needed_units
        ) AS surplus_units
    FROM (
        SELECT
            country, sku_id, cogs,
            ceil(91 * greatest(l30d_demand, 0) + greatest(reserved_stock, 0) - 1e-6)::BIGINT AS needed_units
        FROM trimmed_demand
        JOIN warehouse_position USING (country, sku_id, as_of)
        WHERE as_of = DATE '2024-05-19' AND l30d_demand IS NOT NULL
    )
    JOIN (
        SELECT country, sku_id, order_id, po_date, (confirmed_units - received_units)::DOUBLE AS supply_units
        FROM order_line_outcomes
        WHERE confirmed_units > received_units
        UNION ALL
        SELECT country, sku_id, NULL, NULL, greatest(stock_on_hand, 0)
        FROM warehouse_position
        WHERE as_of = DATE '2024-05-19'
    ) USING (country, sku_id)
)
WHERE surplus_units > 0
