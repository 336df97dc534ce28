-- uses: order_line_outcomes, warehouse_rows
SELECT
    country, supplier_id,
    CASE WHEN age <= 7 THEN '0-7' WHEN age <= 14 THEN '8-14' WHEN age <= 28 THEN '15-28' ELSE '29+' END AS age_band,
    count(*) AS open_lines,
    sum(units)::BIGINT AS open_units,
    min(po_date) AS oldest_po_date,
    sum(units * unit_cost) AS open_cost,
    count(*) - count(unit_cost) AS uncosted_lines
FROM (SELECT *, confirmed_units - received_units AS units, DATE '2024-05-19' - po_date AS age FROM order_line_outcomes)
LEFT JOIN (
    SELECT country, sku_id, arg_max(cogs, grass_date) AS unit_cost
    FROM warehouse_rows
    WHERE cogs IS NOT NULL AND grass_date <= DATE '2024-05-19'
    GROUP BY ALL
) USING (country, sku_id)
WHERE units > 0
GROUP BY ALL
