-- uses: report_positions, sourcing_history, trimmed_demand, demand_volatility, purchase_progress_flags
SELECT
    * EXCLUDE (report_number),
    if(lag(report_number) OVER w = report_number - 1, lag(reorder_recommendation) OVER w, NULL)
        AS previous_recommendation
FROM (
    SELECT
        country, sku_id, as_of, report_number, be_stock, l30d_demand, volatility, avg_lead_time, stddev_lead_time,
        CASE
            WHEN be_stock = 0 THEN 0
            WHEN l30d_demand = 0 THEN if(be_stock > 0, 91, NULL)
            ELSE be_stock / l30d_demand
        END AS coverage,
        CASE
            WHEN stddev_lead_time IS NULL THEN coalesce(abs(volatility), 0)
            ELSE sqrt(stddev_lead_time * stddev_lead_time + volatility * volatility)
        END AS safety_stock,
        3 + safety_stock + coalesce(avg_lead_time, 0) AS reorder_point,
        if(pr_in_progress = 'y' OR coverage - reorder_point > 1e-9, 'no', 'yes') AS reorder_recommendation
    FROM report_positions
    JOIN sourcing_history USING (country, sku_id, grass_date)
    JOIN trimmed_demand USING (country, sku_id, as_of)
    JOIN demand_volatility USING (country, sku_id, as_of)
    LEFT JOIN purchase_progress_flags USING (country, sku_id, as_of)
    WHERE sourcing_status IS NOT NULL
)
WINDOW w AS (PARTITION BY country, sku_id ORDER BY as_of)
