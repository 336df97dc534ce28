-- Each pass keeps the sales up to the limit of the pass before.
-- uses: stock_rows
WITH RECURSIVE passes AS (
    SELECT country, sku_id, count(*) AS observed_days, list(sales) AS kept, 0 AS done
    FROM stock_rows
    WHERE NOT is_out AND sales IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT country, sku_id, observed_days, list_filter(kept, lambda units: units - bound <= 1e-9), done + 1
    FROM (SELECT *, list_avg(kept) + 2 * list_stddev_samp(kept) AS bound FROM passes)
    WHERE list_max(kept) - bound > 1e-9
)
SELECT
    country, sku_id, observed_days,
    len(kept) AS kept_days,
    done AS rounds,
    list_avg(kept) AS baseline_demand,
    list_max(kept) AS highest_kept
FROM passes
QUALIFY done = max(done) OVER (PARTITION BY country, sku_id)
