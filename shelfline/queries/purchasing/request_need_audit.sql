-- uses: reorder_panel
SELECT
    r.*,
    reorder_date AS advice_date,
    coverage, reorder_point,
    CASE
        WHEN reorder_date IS NULL THEN 'no_advice'
        WHEN reorder_recommendation = 'yes' THEN 'advised'
        WHEN in_progress THEN 'already_open'
        ELSE 'ample_cover'
    END AS finding,
    if(l30d_demand > 0, requested_units / l30d_demand, NULL) AS requested_days
FROM (
    SELECT
        country, request_id AS pr_id, sku_id,
        make_timestamp(ctime * 1000000)::DATE AS pr_date,
        sum(quantity)::BIGINT AS requested_units
    FROM purchase_requests
    JOIN (SELECT DISTINCT * FROM request_lines WHERE reason IS DISTINCT FROM 'Re-Inbound') AS l ON l.pr_id = id
    WHERE status IN (1, 3, 4) AND pr_date BETWEEN DATE '2024-04-09' AND DATE '2024-05-20'
    GROUP BY ALL
) AS r
LEFT JOIN reorder_panel AS p ON p.country = r.country AND p.sku_id = r.sku_id AND reorder_date < pr_date
QUALIFY row_number() OVER (PARTITION BY pr_id, r.sku_id ORDER BY reorder_date DESC) = 1
