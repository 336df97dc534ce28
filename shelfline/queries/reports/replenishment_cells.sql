-- Every cell of the regional replenishment summary.
-- uses: replenishment_tracker, run_countries
SELECT 'tracker' AS block, metric, country, metric_value
FROM (
    SELECT country, COLUMNS(* EXCLUDE (country))::DOUBLE
    FROM run_countries
    LEFT JOIN (
        SELECT
            country,
            count(*) AS tracked,
            count(*) FILTER (hit) AS hit_reorder_point,
            count(lead_time_rop_to_pr) FILTER (hit) AS requested,
            count(lead_time_pr_to_po) FILTER (hit) AS ordered,
            count(lead_time_po_to_inbound) FILTER (hit) AS received,
            count(*) FILTER (hit AND lead_time_rop_to_pr IS NULL) AS not_requested,
            count(*) FILTER (hit AND purchasable = 'n') AS out_of_stock,
            avg(lead_time_rop_to_pr) FILTER (hit) AS mean_rop_to_pr,
            avg(lead_time_pr_to_po) FILTER (hit) AS mean_pr_to_po,
            avg(lead_time_po_to_inbound) FILTER (hit) AS mean_po_to_inbound,
            avg(rop_to_oos) FILTER (hit) AS mean_rop_to_oos,
            avg(fulfilment) FILTER (hit) AS mean_fulfilment
        FROM (SELECT *, reorder_recommendation = 'yes' AS hit FROM replenishment_tracker)
        GROUP BY country
    ) USING (country)
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (country))))
