SELECT p.grass_region AS country, s.sku_id, p.itemid, min(p.brand) AS brand
FROM (
    SELECT DISTINCT sku_id, split_part(sku_id, '_', 1) AS item
    FROM daily_stock
    WHERE grass_date IN (DATE '2024-04-22', DATE '2024-05-06', DATE '2024-05-19')
) AS s
JOIN item_profile AS p ON p.itemid = try_cast(s.item AS BIGINT)
WHERE regexp_full_match(s.item, '[0-9]+')
GROUP BY ALL
