-- The snapshot with missing last-purchasable dates filled in and control characters removed.
-- uses: availability_snapshot
SELECT * REPLACE (
    coalesce(last_purchasable_date, min(last_purchasable_date) OVER (PARTITION BY country, as_of))
        AS last_purchasable_date,
    regexp_replace(cat_cluster, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS cat_cluster,
    regexp_replace(category, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS category,
    regexp_replace(shop_name, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS shop_name,
    regexp_replace(supplier_name, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS supplier_name,
    regexp_replace(merchandiser, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS merchandiser,
    regexp_replace(brand, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS brand,
    regexp_replace(item_name, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS item_name,
    regexp_replace(model_name, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS model_name,
    regexp_replace(purchase_type, '[^\t\n\r -\x{10FFFF}]', '', 'g') AS purchase_type
)
FROM availability_snapshot
