-- uses: stock_rows
WITH RECURSIVE
observations AS (SELECT country, sku_id, grass_date, sales FROM stock_rows WHERE NOT is_out AND sales >= 0),
factors AS (
    SELECT country, grass_date, count(*) AS observed_skus, 1::DOUBLE AS factor, 0 AS step
    FROM observations
    GROUP BY ALL
    UNION ALL
    SELECT country, grass_date, count(*), coalesce(sum(sales) / nullif(sum(level), 0), 0), step + 1
    FROM (
        SELECT *, coalesce(sum(sales) OVER w / nullif(sum(factor) OVER w, 0), 0) AS level
        FROM observations JOIN factors USING (country, grass_date)
        WHERE step < 10
        WINDOW w AS (PARTITION BY country, sku_id)
    )
    GROUP BY country, grass_date, step
)
SELECT country, grass_date, observed_skus, factor / nullif(avg(factor) OVER (PARTITION BY country), 0) AS day_factor
FROM factors
WHERE step = 10
