-- uses: prepared_chain
SELECT country, sku_id, open_date, count(DISTINCT pr_id) AS open_requests, min(pr_date) AS oldest_pr_date
FROM (SELECT *, DATE '2024-03-25' + unnest(range(56))::INTEGER AS open_date FROM prepared_chain)
WHERE (pr_status IN (1, 3, 4) AND pr_date <= open_date OR po_status IN (1, 2, 3, 5) AND po_date <= open_date)
    AND (inbound_date IS NULL OR inbound_date > open_date)
GROUP BY ALL
