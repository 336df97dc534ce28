-- uses: warehouse_rows, country_receipts
WITH
stocked AS (SELECT * FROM warehouse_rows WHERE grass_date = DATE '2024-05-19' AND stock_on_hand > 0),
layers AS (
    SELECT
        country, sku_id, receipt_date,
        least(
            delivered,
            stock_on_hand + delivered - sum(delivered) OVER (PARTITION BY country, sku_id ORDER BY receipt_date DESC)
        ) AS units
    FROM stocked
    JOIN (
        SELECT country, sku_id, grass_date AS receipt_date, sum(quantity) AS delivered
        FROM country_receipts
        WHERE quantity > 0 AND grass_date <= DATE '2024-05-19'
        GROUP BY ALL
    ) USING (country, sku_id)
    QUALIFY units > 0
)
SELECT *, (DATE '2024-05-19' - receipt_date)::INTEGER AS age_days FROM layers
UNION ALL
SELECT country, sku_id, NULL, stock_on_hand - coalesce(sum(units), 0) AS left_over, NULL
FROM stocked LEFT JOIN layers USING (country, sku_id)
GROUP BY country, sku_id, stock_on_hand
HAVING left_over > 0
