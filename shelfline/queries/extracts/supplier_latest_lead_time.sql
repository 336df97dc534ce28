-- uses: sourcing_history
SELECT country, supplier_id, grass_date, sku_id, avg_lead_time
FROM sourcing_history
WHERE supplier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, supplier_id ORDER BY grass_date DESC, sku_id DESC) = 1
