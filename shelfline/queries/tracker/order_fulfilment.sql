-- uses: prepared_chain
SELECT
    country, sku_id, pr_id, order_id,
    count(*) AS receipt_rows,
    sum(pr_quantity)::BIGINT AS requested_units,
    sum(inbound_quantity)::BIGINT AS received_units,
    received_units / nullif(requested_units, 0) AS fulfilment
FROM prepared_chain
WHERE inbound_quantity IS NOT NULL
GROUP BY country, sku_id, pr_id, order_id
