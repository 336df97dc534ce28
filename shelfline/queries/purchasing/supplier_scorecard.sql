-- uses: order_line_outcomes, sourcing_history
SELECT
    l.country, l.supplier_id,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    count(lead_days) AS delivered_lines,
    avg(lead_days) AS mean_lead_days,
    median(lead_days) AS median_lead_days,
    sum(received_units) FILTER (lead_days IS NOT NULL AND confirmed_units > 0)
        / sum(confirmed_units) FILTER (lead_days IS NOT NULL AND confirmed_units > 0) AS fill_rate,
    count(lead_days + avg_lead_time) AS planned_lines,
    count(*) FILTER (lead_days <= avg_lead_time) / nullif(planned_lines, 0) AS on_time_rate
FROM order_line_outcomes AS l
ASOF LEFT JOIN (SELECT * FROM sourcing_history WHERE avg_lead_time IS NOT NULL) AS s
    ON s.country = l.country AND s.sku_id = l.sku_id AND l.po_date >= s.grass_date
WHERE l.supplier_id IS NOT NULL
GROUP BY l.country, l.supplier_id
