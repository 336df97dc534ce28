-- The distinct entries of each order's list of SKUs.
SELECT DISTINCT order_id, entry.sku_id, entry.confirmed_quantity
FROM (SELECT order_id, unnest(sku_lines) AS entry FROM purchase_orders)
