-- uses: order_entries, sourcing_history
SELECT
    l.order_id, l.sku_id, country, supplier_id, po_date, confirmed_units,
    coalesce(sum(quantity), 0)::BIGINT AS received_units,
    min(inbound_date) AS first_receipt_date,
    (min(inbound_date) - po_date)::INTEGER AS lead_days
FROM (SELECT order_id, sku_id, sum(confirmed_quantity)::BIGINT AS confirmed_units FROM order_entries GROUP BY ALL) AS l
JOIN (
    SELECT DISTINCT order_id, country, make_timestamp(o.ctime * 1000000)::DATE AS po_date
    FROM purchase_orders AS o
    JOIN purchase_requests USING (request_id)
    WHERE o.status IN (1, 2, 3, 5)
) USING (order_id)
LEFT JOIN (
    SELECT * FROM sourcing_history QUALIFY grass_date = max(grass_date) OVER (PARTITION BY country, sku_id)
) USING (country, sku_id)
LEFT JOIN (
    SELECT DISTINCT *, make_timestamp(inbound_time * 1000000)::DATE AS inbound_date
    FROM receipt_lines
    WHERE quantity > 0
) AS i ON i.order_id = l.order_id AND i.sku_id = l.sku_id AND inbound_date BETWEEN po_date AND DATE '2024-05-19'
WHERE l.sku_id IS NOT NULL AND po_date <= DATE '2024-05-19'
GROUP BY l.order_id, l.sku_id, country, supplier_id, po_date, confirmed_units
