-- uses: prepared_chain
SELECT
    country,
    date_trunc('week', pr_date)::DATE AS week_start,
    count(*) AS requests,
    count(*) FILTER (is_rejected) AS rejected,
    count(order_date) FILTER (NOT is_rejected) AS ordered,
    count(receipt_date) FILTER (NOT is_rejected) AS received,
    avg(order_date - pr_date) FILTER (NOT is_rejected) AS mean_days_to_order,
    avg(receipt_date - pr_date) FILTER (NOT is_rejected) AS mean_days_to_receipt
FROM (
    SELECT
        country, pr_id, pr_date,
        pr_status IN (2, 5, 6) AS is_rejected,
        min(po_date) FILTER (po_status IN (1, 2, 3, 5)) AS order_date,
        min(inbound_date) FILTER (po_status IN (1, 2, 3, 5) AND inbound_quantity > 0) AS receipt_date
    FROM prepared_chain
    GROUP BY ALL
)
GROUP BY ALL
