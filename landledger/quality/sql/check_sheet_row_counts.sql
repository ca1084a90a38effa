WITH delivered AS (
    SELECT 'coverage_rows' AS measure, sheet_id, count(*) AS found FROM coverage_sheet GROUP BY ALL
    UNION ALL
    SELECT 'population_rows', sheet_id,
           count(*) FILTER (row_index >= 2 AND regexp_full_match(cells[1], '[A-Z]{2}'))
    FROM population_sheet
    GROUP BY ALL
),
announced AS (
    SELECT measure, sheet_id, expected
    FROM expectations
    WHERE measure IN ('coverage_rows', 'population_rows') AND sheet_id IS NOT NULL
    QUALIFY rule_id = max(rule_id) OVER (PARTITION BY measure, sheet_id)
)
SELECT measure, sheet_id, coalesce(found, 0) AS observed, expected,
       CASE WHEN expected IS NULL THEN 'unchecked' WHEN expected = observed THEN 'ok'
            ELSE 'refused' END AS status
FROM delivered FULL JOIN announced USING (measure, sheet_id)
