-- uses: order_entries
SELECT DISTINCT
    r.country,
    l.sku_id,
    r.request_id AS pr_id,
    make_timestamp(r.ctime * 1000000)::DATE AS pr_date,
    r.status AS pr_status,
    r.status_text,
    l.reason AS pr_reason,
    l.quantity AS pr_quantity,
    l.sourcing_status,
    o.order_id,
    make_timestamp(o.ctime * 1000000)::DATE AS po_date,
    o.status AS po_status,
    e.confirmed_quantity AS po_quantity,
    i.inbound_id,
    make_timestamp(i.inbound_time * 1000000)::DATE AS inbound_date,
    i.quantity AS inbound_quantity
FROM purchase_requests AS r
LEFT JOIN request_lines AS l ON l.pr_id = r.id
LEFT JOIN purchase_orders AS o ON o.request_id = r.request_id
LEFT JOIN order_entries AS e ON e.order_id = o.order_id AND e.sku_id = l.sku_id
LEFT JOIN receipt_lines AS i ON i.order_id = o.order_id AND i.sku_id = l.sku_id
