-- Each receipt line once, with its UTC date and the country of its order's request.
SELECT country, sku_id, make_timestamp(inbound_time * 1000000)::DATE AS grass_date, quantity
FROM (SELECT DISTINCT * FROM receipt_lines)
JOIN (SELECT DISTINCT order_id, country FROM purchase_orders JOIN purchase_requests USING (request_id)) USING (order_id)
