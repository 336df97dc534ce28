-- uses: coming_bookings
SELECT country, sku_id, count(*) AS bookings, sum(stock) AS reserved_stock
FROM coming_bookings
GROUP BY ALL
