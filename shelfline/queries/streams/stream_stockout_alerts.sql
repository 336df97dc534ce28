-- uses: stock_rows
WITH
accepted AS (
    SELECT * FROM stock_rows
    QUALIFY grass_date = max(grass_date) OVER (PARTITION BY country, sku_id ORDER BY loaded_at, grass_date)
),
changes AS (
    SELECT * FROM accepted
    QUALIFY is_out IS DISTINCT FROM lag(is_out) OVER (PARTITION BY country, sku_id ORDER BY grass_date)
)
SELECT
    country, sku_id, grass_date,
    if(is_out, 'out', 'back') AS alert,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    (grass_date - lag(grass_date) OVER (PARTITION BY country, sku_id ORDER BY grass_date))::INTEGER
        AS days_in_previous_state
FROM changes
QUALIFY days_in_previous_state IS NOT NULL
