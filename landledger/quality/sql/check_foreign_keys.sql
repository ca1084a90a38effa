-- uses: legend, classed_updates
WITH pointers AS (
    SELECT 'coverage_geocode' AS name, geocode::VARCHAR AS value,
           geocode IN (SELECT geocode FROM municipalities) AS found
    FROM coverage_sheet
    UNION ALL
    SELECT 'update_class', class_name_en, class_name_en IN (SELECT class_name_en FROM classed_sheet)
    FROM classed_updates
    UNION ALL
    SELECT 'transition_geocode', geocode, geocode IN (SELECT geocode FROM municipalities)
    FROM transition_rows
    UNION ALL
    SELECT 'transition_class_from', class_from, class_from IN (SELECT class_name_pt FROM legend)
    FROM transition_rows
    UNION ALL
    SELECT 'transition_class_to', class_to, class_to IN (SELECT class_name_pt FROM legend)
    FROM transition_rows
)
SELECT link, count(value) AS checked_rows,
       count(value) FILTER (found IS NOT TRUE) AS broken_rows,
       count(DISTINCT value) FILTER (found IS NOT TRUE) AS missing_values,
       broken_rows = 0 AS passed
FROM unnest(['coverage_geocode', 'update_class', 'transition_geocode',
             'transition_class_from', 'transition_class_to']) AS links (link)
LEFT JOIN pointers ON name = link
GROUP BY link
