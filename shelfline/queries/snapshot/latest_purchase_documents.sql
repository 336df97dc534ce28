-- uses: prepared_chain, report_dates
SELECT
    country, sku_id, as_of,
    request.day AS pr_creation_date, request.id AS last_pr_id, request.units AS incoming_stock,
    placed.day AS po_creation_date, placed.id AS last_order_id,
    last_rejected_date, last_inbound_date
FROM (
    SELECT
        country, sku_id, as_of,
        max({day: pr_date, id: pr_id, units: pr_quantity}) FILTER (
            pr_status IN (1, 3, 4) AND pr_date BETWEEN as_of - 84 AND as_of
            AND (order_id IS NULL OR po_status IN (1, 2, 3, 5))
        ) AS request,
        max({day: po_date, id: order_id}) FILTER (
            po_status IN (1, 2, 3, 5) AND po_date BETWEEN as_of - 84 AND as_of
        ) AS placed,
        max(pr_date) FILTER (pr_status IN (2, 5, 6) AND pr_date < as_of) AS last_rejected_date,
        max(inbound_date) FILTER (
            pr_status = 4 AND po_status IN (2, 3, 5) AND pr_date < as_of AND inbound_quantity IS DISTINCT FROM 0
            AND (status_text || pr_reason || pr_quantity || sourcing_status || po_quantity || inbound_id) IS NOT NULL
        ) AS last_inbound_date
    FROM prepared_chain, report_dates
    GROUP BY ALL
)
