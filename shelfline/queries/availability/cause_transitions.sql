-- uses: availability_states, report_dates
SELECT *, skus / sum(skus) OVER (PARTITION BY country, from_date, from_state) AS share
FROM (
    SELECT country, from_date, from_state, to_state, to_date, count(*) AS skus
    FROM (
        SELECT
            country, sku_id,
            earlier.as_of AS from_date,
            later.as_of AS to_date,
            coalesce(max(state) FILTER (s.as_of = earlier.as_of), 'absent') AS from_state,
            coalesce(max(state) FILTER (s.as_of = later.as_of), 'absent') AS to_state
        FROM report_dates AS earlier
        JOIN report_dates AS later ON later.report_number = earlier.report_number + 1
        JOIN availability_states AS s ON s.as_of IN (earlier.as_of, later.as_of)
        GROUP BY ALL
    )
    GROUP BY ALL
)
