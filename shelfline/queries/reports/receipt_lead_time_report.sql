-- uses: labelled_signals, request_lead_time_report, supplier_latest_lead_time
SELECT d.*, cat_cluster, purchase_type, avg_lead_time
FROM (
    SELECT
        country, pr_id, order_id, inbound_id, supplier_id, supplier_name,
        avg(coverage_at_pr) AS coverage_at_pr,
        avg(lead_time_rop_to_pr) AS lead_time_rop_to_pr,
        avg(po_date - pr_date) AS lead_time_pr_to_po,
        avg(inbound_date - po_date) AS lead_time_po_to_inbound,
        avg(inbound_date - reorder_date) AS lead_time_rop_to_inbound
    FROM labelled_signals
    WHERE inbound_date BETWEEN DATE '2024-03-25' AND DATE '2024-05-19'
    GROUP BY ALL
) AS d
JOIN request_lead_time_report USING (country, pr_id, supplier_id, supplier_name)
LEFT JOIN supplier_latest_lead_time USING (country, supplier_id)
QUALIFY row_number() OVER (
    PARTITION BY country, pr_id, order_id ORDER BY lead_time_po_to_inbound, inbound_id, supplier_id, supplier_name
) = 1
