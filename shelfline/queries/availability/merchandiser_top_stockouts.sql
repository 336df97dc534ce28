-- uses: availability_snapshot, availability_states
SELECT
    country, merchandiser,
    (row_number() OVER (PARTITION BY country, merchandiser ORDER BY loss DESC, sku_id))::INTEGER AS loss_rank,
    sku_id,
    state AS cause,
    loss::DOUBLE AS daily_loss
FROM (SELECT *, l30d_demand::DECIMAL(19, 2) * item_price::DECIMAL(19, 2) AS loss FROM availability_snapshot)
JOIN availability_states USING (country, sku_id, as_of)
WHERE as_of = DATE '2024-05-19' AND state NOT IN ('purchasable', 'others') AND loss IS NOT NULL
QUALIFY loss_rank <= 10
