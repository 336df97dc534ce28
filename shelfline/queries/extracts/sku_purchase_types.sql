-- uses: linked_purchase_types
SELECT country, sku_id, min(purchase_type) AS purchase_type, count(DISTINCT purchase_type) AS type_count
FROM linked_purchase_types
GROUP BY country, sku_id
