-- uses: staged_series
SELECT 'fact_transition' AS table_name, geocode, period, class_from AS class_name, class_to,
       count(*) AS copies
FROM transition_rows
WHERE class_from IS NOT NULL AND class_to IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'fact_coverage', geocode, NULL, class_name, NULL, count(*)
FROM staged_series
WHERE geocode IS NOT NULL AND class_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
