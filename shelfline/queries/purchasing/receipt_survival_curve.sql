-- uses: order_line_outcomes
SELECT *, product(1 - delivered / at_risk) OVER (PARTITION BY country ORDER BY duration_days) AS still_waiting
FROM (
    SELECT
        country, duration_days,
        count(*) FILTER (coalesce(lead_days, DATE '2024-05-19' - po_date) >= duration_days) AS at_risk,
        count(*) FILTER (lead_days = duration_days) AS delivered
    FROM (SELECT DISTINCT country, lead_days AS duration_days FROM order_line_outcomes WHERE lead_days IS NOT NULL)
    JOIN order_line_outcomes USING (country)
    GROUP BY ALL
)
