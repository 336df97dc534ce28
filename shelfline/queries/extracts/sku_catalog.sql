-- The shop name is cut into whole or broken-off UTF-8 sequences, which are decoded one by one.
SELECT
    p.grass_region AS country,
    p.itemid || '_' || p.modelid AS sku_id,
    array_to_string(
        list_transform(
            regexp_extract_all(
                hex(p.shop_name),
                '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
                    || '|(F0[9AB].|F48.|F[123][89AB].)([89AB].){0,2}|..'
            ),
            lambda part: coalesce(try(decode(unhex(part))), chr(65533))
        ),
        ''
    ) AS shop_name,
    if(isnan(p.item_price), NULL, p.item_price) AS item_price,
    p.main_cat,
    c.cat_cluster
FROM (SELECT DISTINCT * FROM item_profile WHERE is_b2c = 1) AS p
LEFT JOIN category_map AS c ON c.country = p.grass_region AND c.catid = p.main_cat
