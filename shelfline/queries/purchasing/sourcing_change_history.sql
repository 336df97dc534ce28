-- uses: sourcing_history
SELECT
    country, sku_id,
    min(grass_date) AS valid_from,
    lead(min(grass_date)) OVER w AS valid_to,
    (row_number() OVER w)::INTEGER AS period_number,
    supplier_id, sourcing_status, merchandiser,
    count(*) AS observed_days
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY country, sku_id ORDER BY grass_date) - row_number() OVER (
            PARTITION BY country, sku_id, supplier_id, sourcing_status, merchandiser ORDER BY grass_date
        ) AS island
    FROM sourcing_history
)
GROUP BY country, sku_id, supplier_id, sourcing_status, merchandiser, island
WINDOW w AS (PARTITION BY country, sku_id ORDER BY min(grass_date))
