SELECT
    o.order_id,
    CASE
        WHEN count(inbound_time) > 0 THEN 'delivered'
        WHEN ctime + 1209600 < epoch(TIMESTAMP '2024-05-20') THEN 'overdue'
        ELSE 'waiting'
    END AS outcome,
    coalesce(sum(quantity), 0)::BIGINT AS timely_units,
    min(inbound_time) AS first_receipt_time
FROM (SELECT DISTINCT order_id, ctime FROM purchase_orders WHERE status IN (1, 2, 3, 5)) AS o
LEFT JOIN (SELECT DISTINCT * FROM receipt_lines WHERE quantity > 0) AS i
    ON i.order_id = o.order_id AND inbound_time BETWEEN ctime AND ctime + 1209600
GROUP BY o.order_id, ctime
