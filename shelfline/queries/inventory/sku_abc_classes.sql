-- uses: stock_rows, sku_catalog
SELECT
    country, sku_id, units, revenue,
    row_number() OVER ranked AS revenue_rank,
    sum(cents) OVER ranked / sum(cents) OVER whole AS cumulative_share,
    CASE
        WHEN 100 * (sum(cents) OVER ranked - cents) < 80 * sum(cents) OVER whole THEN 'A'
        WHEN 100 * (sum(cents) OVER ranked - cents) < 95 * sum(cents) OVER whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        country, sku_id,
        sum(coalesce(sales, 0) + coalesce(flash_sales, 0)) AS units,
        round_even(units * item_price, 2) AS revenue,
        (revenue * 100)::HUGEINT AS cents
    FROM stock_rows
    JOIN sku_catalog USING (country, sku_id)
    WHERE grass_date BETWEEN DATE '2024-02-20' AND DATE '2024-05-19'
    GROUP BY country, sku_id, item_price
)
WHERE revenue > 0
WINDOW whole AS (PARTITION BY country), ranked AS (PARTITION BY country ORDER BY revenue DESC, sku_id)
