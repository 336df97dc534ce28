-- uses: labelled_signals
SELECT
    country, pr_id, supplier_id, supplier_name,
    avg(lead_time_rop_to_pr) AS lead_time_rop_to_pr,
    avg(coverage_at_rop) AS coverage_at_rop,
    avg(coverage_at_pr) AS coverage_at_pr,
    (
        SELECT cat_cluster FROM labelled_signals AS o
        WHERE o.country = s.country AND o.pr_id = s.pr_id AND cat_cluster IS NOT NULL
        GROUP BY cat_cluster ORDER BY count(*) DESC, cat_cluster LIMIT 1
    ) AS cat_cluster,
    (
        SELECT purchase_type FROM labelled_signals AS o
        WHERE o.country = s.country AND o.pr_id = s.pr_id AND purchase_type IS NOT NULL
        GROUP BY purchase_type ORDER BY count(*) DESC, purchase_type LIMIT 1
    ) AS purchase_type
FROM labelled_signals AS s
WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
GROUP BY country, pr_id, supplier_id, supplier_name
