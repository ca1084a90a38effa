-- uses: check_sheet_row_counts, check_required_columns, check_unique_keys, check_foreign_keys
-- uses: orphan_coverage_rows, check_area_conservation, check_period_sets, check_spot_values
SELECT check_name, failures, failures = 0 AS passed, max(failures) OVER () = 0 AS may_publish
FROM (
    SELECT 'check_sheet_row_counts' AS check_name, count(*) AS failures
    FROM check_sheet_row_counts WHERE status = 'refused'
    UNION ALL
    SELECT 'check_area_conservation', count(*)
    FROM check_area_conservation WHERE status IN ('too_small', 'too_large')
    UNION ALL SELECT 'check_required_columns', count(*) FROM check_required_columns WHERE NOT passed
    UNION ALL SELECT 'check_foreign_keys', count(*) FROM check_foreign_keys WHERE NOT passed
    UNION ALL SELECT 'check_period_sets', count(*) FROM check_period_sets WHERE NOT passed
    UNION ALL SELECT 'check_spot_values', count(*) FROM check_spot_values WHERE NOT passed
    UNION ALL SELECT 'check_unique_keys', count(*) FROM check_unique_keys
    UNION ALL SELECT 'orphan_coverage_rows', count(*) FROM orphan_coverage_rows
)
