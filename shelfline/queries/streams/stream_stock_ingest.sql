-- uses: stock_rows
SELECT
    country, grass_date,
    count(*) FILTER (delay <= 7) AS main_rows,
    count(*) FILTER (delay > 7) AS late_rows,
    coalesce(sum(sales) FILTER (delay <= 7), 0) AS main_sales
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE - grass_date AS delay FROM stock_rows)
GROUP BY ALL
