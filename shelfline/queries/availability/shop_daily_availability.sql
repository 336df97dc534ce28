-- uses: stock_rows
SELECT
    *,
    1 - sum(out_skus) OVER week / sum(listed_skus) OVER week AS availability_7d,
    out_skus / nullif(sum(out_skus) OVER (PARTITION BY country, grass_date), 0) AS share_of_stockouts,
    (rank() OVER (PARTITION BY country, grass_date ORDER BY out_skus DESC))::INTEGER AS stockout_rank
FROM (
    SELECT country, shopid, grass_date, count(*) AS listed_skus, count(*) FILTER (is_out) AS out_skus
    FROM stock_rows
    GROUP BY ALL
)
WINDOW week AS (PARTITION BY country, shopid ORDER BY grass_date RANGE INTERVAL 6 DAYS PRECEDING)
