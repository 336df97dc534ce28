SELECT *
FROM (
    SELECT
        grass_region AS country, sku_id, grass_date, sourcing_status, supplier_id, supplier_name,
        if(isnan(avg_lead_time), NULL, avg_lead_time) AS avg_lead_time,
        if(isnan(stddev_lead_time), NULL, stddev_lead_time) AS stddev_lead_time,
        merchandiser, item_name, model_name
    FROM sourcing_daily
    WHERE grass_date >= DATE '2024-04-08'
)
QUALIFY row_number() OVER (
    PARTITION BY country, sku_id, grass_date
    ORDER BY sourcing_status, supplier_id, supplier_name, avg_lead_time, stddev_lead_time, merchandiser, item_name,
        model_name
) = 1
