-- uses: first_requests, reorder_panel, sourcing_history
SELECT first_requests.*, run_end_date, start_censored, lead_time_is_new, coalesce(calm_date < pr_date, false) AS lapsed
FROM first_requests
JOIN (
    SELECT
        country, sku_id,
        min(reorder_date) AS reorder_date,
        max(reorder_date) AS run_end_date,
        last(next_date ORDER BY reorder_date) AS calm_date,
        min(place) = 1 AS start_censored,
        first(gains_lead_time ORDER BY reorder_date) AS lead_time_is_new
    FROM (
        SELECT
            country, sku_id, reorder_date, reorder_recommendation,
            row_number() OVER days AS place,
            lead(reorder_date) OVER days AS next_date,
            avg_lead_time IS NOT NULL AND lag(avg_lead_time IS NULL, 1, false) OVER days AS gains_lead_time,
            sum((reorder_recommendation = 'no')::INTEGER) OVER days AS earlier_noes
        FROM reorder_panel
        LEFT JOIN (SELECT *, grass_date AS reorder_date FROM sourcing_history) USING (country, sku_id, reorder_date)
        WINDOW days AS (PARTITION BY country, sku_id ORDER BY reorder_date)
    )
    WHERE reorder_recommendation = 'yes'
    GROUP BY country, sku_id, earlier_noes
) USING (country, sku_id, reorder_date)
