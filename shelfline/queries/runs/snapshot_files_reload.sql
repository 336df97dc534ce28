-- uses: availability_snapshot
SELECT
    country, as_of, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT if(cell = '-0.0', '0.0', cell)) AS distinct_count
FROM (SELECT country, as_of, COLUMNS(* EXCLUDE (country, as_of))::VARCHAR FROM availability_snapshot)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (country, as_of))))
GROUP BY ALL
