-- uses: prepared_chain, report_dates
SELECT
    country, sku_id, as_of,
    if(bool_or(requested) OR bool_or(ordered), 'y', 'n') AS pr_generated,
    if(bool_or(ordered), 'y', 'n') AS po_generated,
    if(bool_or(requested AND unordered) OR bool_or(ordered AND undelivered), 'y', 'n') AS pr_in_progress,
    if(bool_or(ordered AND undelivered), 'y', 'n') AS po_in_progress,
    if(bool_or(pr_status IN (2, 4, 5, 6) AND pr_date BETWEEN as_of - 13 AND as_of), 'yes', 'no') AS cancelled_pr_po
FROM (
    SELECT
        *,
        pr_status IN (1, 3, 4) AND pr_date BETWEEN as_of - 14 AND as_of AS requested,
        po_status IN (1, 2, 3, 5) AND po_date BETWEEN as_of - 14 AND as_of AS ordered,
        coalesce(po_date > as_of, true) AS unordered,
        coalesce(inbound_date > as_of, true) AS undelivered
    FROM prepared_chain, report_dates
)
GROUP BY ALL
