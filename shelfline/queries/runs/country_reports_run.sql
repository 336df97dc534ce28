-- uses: availability_detail_report, stockout_action_lists, replenishment_tracker, request_lead_time_report
-- uses: receipt_lead_time_report, run_countries
SELECT
    country, report,
    if(report = 'detail_two_weeks_ago', DATE '2024-05-06', DATE '2024-05-19') AS report_date,
    count(published.report) AS row_count,
    count(DISTINCT supplier_id) AS supplier_count
FROM run_countries
CROSS JOIN unnest([
    'detail_two_weeks_ago', 'detail_yesterday', 'stock_sync_issue', 'oos_recent_no_pr', 'pr_but_no_po',
    'po_but_no_stock', 'oos_long_no_pr', 'tracker', 'requests', 'receipts'
]) AS reports(report)
LEFT JOIN (
    SELECT country, if(as_of = DATE '2024-05-06', 'detail_two_weeks_ago', 'detail_yesterday') AS report, supplier_id
    FROM availability_detail_report
    UNION ALL SELECT country, report, supplier_id FROM stockout_action_lists
    UNION ALL SELECT country, 'tracker', supplier_id FROM replenishment_tracker
    UNION ALL SELECT country, 'requests', supplier_id FROM request_lead_time_report
    UNION ALL SELECT country, 'receipts', supplier_id FROM receipt_lead_time_report
) AS published USING (country, report)
GROUP BY country, report
