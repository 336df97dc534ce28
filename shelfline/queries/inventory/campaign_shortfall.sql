-- uses: coming_bookings, warehouse_rows
SELECT
    country, sku_id, available_units,
    sum(stock) AS booked_units,
    sum(stock) - available_units AS short_units,
    min(start_date) FILTER (booked > available_units) AS first_short_date
FROM (
    SELECT
        *,
        greatest(coalesce(on_hand, 0), 0) AS available_units,
        sum(stock) OVER (PARTITION BY country, sku_id ORDER BY start_date) AS booked
    FROM coming_bookings
    LEFT JOIN (
        SELECT country, sku_id, arg_max(stock_on_hand, grass_date) AS on_hand
        FROM warehouse_rows
        WHERE grass_date <= DATE '2024-05-19' AND stock_on_hand IS NOT NULL
        GROUP BY ALL
    ) USING (country, sku_id)
    WHERE stock > 0
)
GROUP BY country, sku_id, available_units
HAVING sum(stock) > available_units
