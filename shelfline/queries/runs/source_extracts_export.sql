-- uses: sku_brands, purchase_chain, campaign_reserve, linked_purchase_types, run_countries
SELECT country, extract_name, count(exported.extract_name) AS row_count
FROM run_countries
CROSS JOIN unnest([
    'stock', 'sourcing', 'cost', 'colour', 'category', 'profile', 'brand', 'chain', 'campaign', 'purchase_type'
]) AS extracts(extract_name)
LEFT JOIN (
    SELECT grass_region AS country, 'stock' AS extract_name FROM daily_stock
    WHERE grass_date >= DATE '2024-02-19' AND contract_type IN ('B2C', 'B2B2C')
    UNION ALL SELECT grass_region, 'sourcing' FROM sourcing_daily WHERE grass_date >= DATE '2024-04-08'
    UNION ALL SELECT grass_region, 'cost' FROM warehouse_daily WHERE grass_date >= DATE '2024-02-19'
    UNION ALL SELECT grass_region, 'colour' FROM warehouse_daily WHERE grass_date >= DATE '2024-02-19'
    UNION ALL SELECT country, 'category' FROM category_map
    UNION ALL SELECT grass_region, 'profile' FROM item_profile WHERE is_b2c = 1
    UNION ALL SELECT country, 'brand' FROM sku_brands
    UNION ALL SELECT country, 'chain' FROM purchase_chain
    UNION ALL SELECT country, 'campaign' FROM campaign_reserve
    UNION ALL SELECT country, 'purchase_type' FROM linked_purchase_types
) AS exported USING (country, extract_name)
GROUP BY country, extract_name
