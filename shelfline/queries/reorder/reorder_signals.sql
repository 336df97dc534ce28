-- uses: reorder_panel
SELECT
    country, sku_id,
    max(reorder_date) AS reorder_date,
    last(reorder_point ORDER BY reorder_date) AS reorder_point,
    min(reorder_date) AS run_start_date,
    count(*) AS run_rows
FROM (
    SELECT
        *,
        sum((reorder_recommendation = 'no')::INTEGER) OVER (PARTITION BY country, sku_id ORDER BY reorder_date DESC)
            AS later_noes
    FROM reorder_panel
)
WHERE reorder_recommendation = 'yes' AND later_noes > 0
GROUP BY country, sku_id, later_noes
