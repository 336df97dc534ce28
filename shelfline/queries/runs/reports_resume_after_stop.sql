-- uses: source_extracts_export, availability_snapshot, country_reports_run, run_countries
SELECT country, 'extracts' AS stage, 1 AS built_in_attempt, sum(row_count)::BIGINT AS row_count
FROM source_extracts_export GROUP BY country
UNION ALL
SELECT country, 'snapshots', 2, count(sku_id)
FROM run_countries LEFT JOIN availability_snapshot USING (country) GROUP BY country
UNION ALL
SELECT country, 'tracker', 3, sum(row_count)::BIGINT
FROM country_reports_run WHERE report IN ('tracker', 'requests', 'receipts') GROUP BY country
UNION ALL
SELECT country, 'reports', 4, sum(row_count)::BIGINT
FROM country_reports_run GROUP BY country
