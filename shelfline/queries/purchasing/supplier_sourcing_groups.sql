WITH RECURSIVE
links AS (SELECT DISTINCT country, sku_id, supplier_id FROM supplier_skus JOIN supplier_master USING (supplier_id)),
neighbours AS (
    SELECT DISTINCT a.supplier_id AS reached, b.supplier_id AS next
    FROM links AS a JOIN links AS b USING (country, sku_id)
),
reachable AS (
    SELECT supplier_id, supplier_id AS reached FROM supplier_master
    UNION
    SELECT supplier_id, next FROM reachable JOIN neighbours USING (reached)
)
SELECT supplier_id, country, group_id, group_suppliers, group_skus, coalesce(sole, 0) AS sole_source_skus
FROM supplier_master
JOIN (
    SELECT
        r.supplier_id,
        min(reached) AS group_id,
        count(DISTINCT reached) AS group_suppliers,
        count(DISTINCT sku_id) AS group_skus
    FROM reachable AS r
    LEFT JOIN links ON links.supplier_id = reached
    GROUP BY ALL
) USING (supplier_id)
LEFT JOIN (
    SELECT supplier_id, count(*) AS sole
    FROM (SELECT * FROM links QUALIFY count(*) OVER (PARTITION BY country, sku_id) = 1)
    GROUP BY ALL
) USING (supplier_id)
