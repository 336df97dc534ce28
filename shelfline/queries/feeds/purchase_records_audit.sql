-- uses: order_entries
SELECT problem, document_id, count(*) AS records
FROM (
    SELECT 'request_without_lines' AS problem, request_id AS document_id
    FROM purchase_requests ANTI JOIN request_lines ON pr_id = id
    UNION ALL
    SELECT 'line_without_request', pr_id::VARCHAR
    FROM (SELECT DISTINCT * FROM request_lines) ANTI JOIN purchase_requests ON pr_id = id
    UNION ALL
    SELECT 'order_without_request', order_id
    FROM (SELECT DISTINCT * FROM purchase_orders) ANTI JOIN purchase_requests USING (request_id)
    UNION ALL
    SELECT 'order_before_request', order_id
    FROM (SELECT DISTINCT * FROM purchase_orders) AS o JOIN purchase_requests AS r USING (request_id)
    WHERE o.ctime < r.ctime
    UNION ALL
    SELECT 'receipt_without_order', inbound_id
    FROM (SELECT DISTINCT * FROM receipt_lines) ANTI JOIN purchase_orders USING (order_id)
    UNION ALL
    SELECT 'receipt_before_order', inbound_id
    FROM (SELECT DISTINCT * FROM receipt_lines) AS i
    SEMI JOIN purchase_orders AS o ON o.order_id = i.order_id AND i.inbound_time < o.ctime
    UNION ALL
    SELECT 'receipt_not_ordered', inbound_id
    FROM (SELECT DISTINCT * FROM receipt_lines) ANTI JOIN order_entries USING (order_id, sku_id)
    WHERE order_id IN (SELECT order_id FROM purchase_orders)
)
GROUP BY ALL
