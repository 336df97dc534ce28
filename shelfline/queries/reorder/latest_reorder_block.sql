-- uses: reorder_panel
SELECT country, sku_id, reorder_date, reorder_recommendation, reorder_point, has_yes
FROM (
    SELECT
        *,
        row_number() OVER w AS place,
        lag(reorder_recommendation) OVER w AS day_before,
        bool_or(reorder_recommendation = 'yes') OVER (PARTITION BY country, sku_id) AS has_yes
    FROM reorder_panel
    WINDOW w AS (PARTITION BY country, sku_id ORDER BY reorder_date)
)
WHERE place = 1 OR (place > 2 AND reorder_recommendation = 'yes' AND day_before = 'no')
QUALIFY place = max(place) OVER (PARTITION BY country, sku_id)
