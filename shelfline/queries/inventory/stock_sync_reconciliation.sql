-- uses: stock_rows, warehouse_rows
SELECT
    country, grass_date,
    count(*) FILTER (w.sku_id IS NULL) AS only_in_shop,
    count(*) FILTER (s.sku_id IS NULL) AS only_in_warehouse,
    count(*) FILTER (s.sku_id = w.sku_id AND be_stock - stock_on_hand IS NULL) AS unknown_stock,
    count(*) FILTER (be_stock = stock_on_hand) AS in_step,
    count(*) FILTER (be_stock > stock_on_hand) AS shop_higher,
    count(*) FILTER (be_stock < stock_on_hand) AS warehouse_higher,
    coalesce(sum(abs(be_stock - stock_on_hand)), 0) AS gap_units
FROM stock_rows AS s
FULL JOIN warehouse_rows AS w USING (country, sku_id, grass_date)
GROUP BY ALL
