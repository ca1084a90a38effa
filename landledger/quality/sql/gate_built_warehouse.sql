-- with: municipalities = edition_places, transition_rows = built_exports
-- uses: orphan_coverage_rows, check_area_conservation, check_period_sets, check_spot_values
SELECT check_name, geocode, count(*) AS report_rows, count(*) FILTER (NOT passed) AS failures,
       bool_and(bool_and(passed)) OVER () AS may_publish
FROM (
    SELECT 'orphan_coverage_rows' AS check_name, geocode, false AS passed FROM orphan_coverage_rows
    UNION ALL
    SELECT 'check_area_conservation', geocode, status NOT IN ('too_small', 'too_large')
    FROM check_area_conservation
    UNION ALL
    SELECT 'check_period_sets', geocode, passed FROM check_period_sets
    UNION ALL
    SELECT 'check_spot_values', geocode, passed
    FROM check_spot_values JOIN expectations USING (rule_id)
)
GROUP BY check_name, geocode
