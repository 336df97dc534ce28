-- uses: report_positions, warehouse_rows, campaign_reserve
SELECT
    country, sku_id, as_of, w.cogs, w.color,
    coalesce(w.stock_on_hand, 0) AS stock_on_hand,
    reserved_stock,
    if(coalesce(w.stock_on_hand, 0) = 0, 0, greatest(w.stock_on_hand - coalesce(reserved_stock, 0), 0))
        AS sellable_stock,
    if(
        EXISTS (
            SELECT 1 FROM warehouse_rows AS c
            WHERE c.country = p.country AND c.sku_id = p.sku_id AND c.color IN ('Red', 'Black', 'Grey')
                AND c.grass_date BETWEEN p.as_of - 6 AND p.as_of
        ),
        'yes',
        'no'
    ) AS slow_colour_last_week
FROM report_positions AS p
LEFT JOIN warehouse_rows AS w USING (country, sku_id, grass_date)
LEFT JOIN campaign_reserve USING (country, sku_id)
