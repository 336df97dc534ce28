-- uses: stock_history, sourcing_history, open_purchase_days
SELECT
    country, sku_id,
    grass_date AS reorder_date,
    list_avg(list_filter(month, lambda units: bound IS NULL OR units - bound <= 1e-9)) AS l30d_demand,
    CASE
        WHEN offered_days = 0 THEN NULL
        WHEN coalesce(spread, 0) = 0 THEN 0
        WHEN centre = 0 THEN 7
        ELSE least(spread / centre, 7)
    END AS volatility,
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
    open_requests IS NOT NULL AS in_progress,
    if(in_progress OR coverage - reorder_point > 1e-9, 'no', 'yes') AS reorder_recommendation
FROM (
    SELECT
        country, sku_id, grass_date, be_stock,
        list(demand) OVER short AS month,
        avg(demand) OVER short + 2 * stddev_samp(demand) OVER short AS bound,
        sum(on_offer::INTEGER) OVER long AS offered_days,
        avg(demand) OVER long AS centre,
        stddev_samp(demand) OVER long AS spread
    FROM (SELECT *, real_sales IS DISTINCT FROM 'x' AS on_offer, if(on_offer, sales, NULL) AS demand FROM stock_history)
    WINDOW
        short AS (PARTITION BY country, sku_id ORDER BY grass_date RANGE INTERVAL 29 DAYS PRECEDING),
        long AS (PARTITION BY country, sku_id ORDER BY grass_date RANGE INTERVAL 84 DAYS PRECEDING)
)
LEFT JOIN sourcing_history USING (country, sku_id, grass_date)
LEFT JOIN (SELECT *, open_date AS grass_date FROM open_purchase_days) USING (country, sku_id, grass_date)
WHERE grass_date BETWEEN DATE '2024-03-25' AND DATE '2024-05-19'
