-- uses: stock_rows
SELECT
    s.*,
    earlier.sku_id IS NOT NULL AS seen_starting,
    later.sku_id IS NOT NULL AS recovered,
    later.be_stock AS restock_units
FROM (
    SELECT country, sku_id, min(grass_date) AS start_date, max(grass_date) AS end_date, count(*)::INTEGER AS spell_days
    FROM (
        SELECT *, grass_date - (row_number() OVER (PARTITION BY country, sku_id ORDER BY grass_date))::INTEGER AS island
        FROM stock_rows
        WHERE is_out
    )
    GROUP BY country, sku_id, island
) AS s
LEFT JOIN stock_rows AS earlier
    ON earlier.country = s.country AND earlier.sku_id = s.sku_id AND earlier.grass_date = start_date - 1
LEFT JOIN stock_rows AS later
    ON later.country = s.country AND later.sku_id = s.sku_id AND later.grass_date = end_date + 1
