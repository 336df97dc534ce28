-- uses: reorder_advice, sourcing_history, warehouse_rows, stock_history, sku_catalog, stockout_onsets
-- uses: purchase_progress_flags
SELECT
    country, sku_id, source.avg_lead_time, cogs,
    CASE WHEN latest.real_sales = 'x' THEN 'n' WHEN latest.grass_date IS NOT NULL THEN 'y' END AS purchasable,
    latest.l30d_forecast AS forecast_yesterday,
    if(latest.grass_date IS NULL, NULL, item_price) AS item_price,
    if(purchasable = 'n' AND reorder_recommendation = 'yes', oos_date - a.as_of, NULL)::INTEGER AS rop_to_oos,
    previous_date_oos, total_90d_sales,
    coalesce(cancelled_pr_po, 'no') AS cancelled_pr_po
FROM (SELECT * FROM reorder_advice WHERE as_of = DATE '2024-04-22') AS a
JOIN (SELECT * FROM sourcing_history WHERE grass_date = DATE '2024-05-19' AND sourcing_status = 0) AS source
    USING (country, sku_id)
LEFT JOIN (SELECT * FROM warehouse_rows WHERE grass_date = DATE '2024-05-19') USING (country, sku_id)
LEFT JOIN (SELECT * FROM stock_history WHERE grass_date = DATE '2024-05-19') AS latest USING (country, sku_id)
LEFT JOIN sku_catalog USING (country, sku_id)
LEFT JOIN (SELECT * FROM stockout_onsets WHERE onset_number = 1) USING (country, sku_id)
LEFT JOIN (SELECT * FROM purchase_progress_flags WHERE as_of = DATE '2024-05-19') USING (country, sku_id)
LEFT JOIN (
    SELECT
        country, sku_id,
        arg_max(if(real_sales = 'x', 1, 0), grass_date) FILTER (grass_date < DATE '2024-04-22') AS previous_date_oos,
        sum(coalesce(sales, 0) + coalesce(flash_sales, 0))
            FILTER (grass_date BETWEEN DATE '2024-05-19' - 89 AND DATE '2024-05-19') AS total_90d_sales
    FROM stock_history
    GROUP BY ALL
) USING (country, sku_id)
