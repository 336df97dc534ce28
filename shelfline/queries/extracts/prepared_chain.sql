-- uses: purchase_chain
SELECT
    *,
    pr_quantity || '_' || pr_reason || '_' || pr_id AS request_trace,
    coalesce(request_trace, 'nan') || '_' || coalesce(order_id, 'nan') || '_'
        || coalesce(inbound_quantity::VARCHAR, 'n.a.') || '_' || coalesce(po_quantity::VARCHAR, 'nan') || '_'
        || pr_date AS receipt_trace
FROM purchase_chain
WHERE sku_id IS NOT NULL AND pr_reason IS DISTINCT FROM 'Re-Inbound'
