-- The purchasable status on every day of the history.
-- uses: own_stock_rows
SELECT
    *,
    (as_of - coalesce(last_purchasable_date, min(last_purchasable_date) OVER (PARTITION BY country, as_of)))::INTEGER
        AS days_since_purchasable
FROM (
    SELECT
        country, sku_id,
        grass_date AS as_of,
        if(is_out, 'n', 'y') AS purchasable_today,
        max(if(is_out, NULL, grass_date)) OVER (PARTITION BY country, sku_id ORDER BY grass_date)
            AS last_purchasable_date
    FROM own_stock_rows
)
