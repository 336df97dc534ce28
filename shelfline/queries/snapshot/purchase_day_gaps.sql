-- uses: purchasable_status, latest_purchase_documents
SELECT
    country, sku_id, as_of,
    (last_purchasable_date - pr_creation_date)::INTEGER AS days_pr_to_oos,
    (po_creation_date - pr_creation_date)::INTEGER AS days_pr_to_po,
    (as_of - pr_creation_date)::INTEGER AS days_since_pr,
    coalesce(as_of - po_creation_date, 90)::INTEGER AS days_since_po
FROM purchasable_status
LEFT JOIN latest_purchase_documents USING (country, sku_id, as_of)
