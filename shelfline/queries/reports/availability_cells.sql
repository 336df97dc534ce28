-- Every cell of the regional availability summary.
-- uses: availability_snapshot, availability_states, run_countries
SELECT
    block, metric, country,
    sum(CASE WHEN metric IN ('total', state) THEN weight WHEN state IS NOT NULL THEN 0 END) AS metric_value
FROM run_countries
CROSS JOIN unnest(['two_weeks_ago', 'yesterday', 'demand_weighted']) AS blocks(block)
CROSS JOIN unnest([
    'total', 'purchasable', 'others', 'stock_sync_issue', 'oos_recent_no_pr', 'pr_but_no_po', 'po_but_no_stock',
    'oos_long_no_pr'
]) AS metrics(metric)
LEFT JOIN (
    SELECT country, block, state, if(block = 'demand_weighted', coalesce(l30d_demand, 0), 1) AS weight
    FROM availability_snapshot
    JOIN availability_states USING (country, sku_id, as_of)
    JOIN (
        VALUES ('two_weeks_ago', DATE '2024-05-06'), ('yesterday', DATE '2024-05-19'),
            ('demand_weighted', DATE '2024-05-19')
    ) AS b(block, as_of) USING (as_of)
) USING (country, block)
GROUP BY ALL
