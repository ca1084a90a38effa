SELECT table_name, column_name, checked_rows, checked_rows - filled AS null_rows,
       checked_rows = filled AS passed
FROM (
    SELECT 'coverage_sheet' AS table_name, count(*) AS checked_rows,
           unnest(['geocode', 'municipality', 'state', 'class_level_0']) AS column_name,
           unnest([count(geocode), count(municipality), count(state), count(class_level_0)])
               AS filled
    FROM coverage_sheet
    UNION ALL
    SELECT 'transition_rows', count(*),
           unnest(['geocode', 'municipality', 'period', 'class_from', 'class_to', 'area_ha']),
           unnest([count(geocode), count(municipality), count(period),
                   count(class_from), count(class_to), count(area_ha)])
    FROM transition_rows
    UNION ALL
    SELECT 'population_sheet', count(*),
           unnest(['uf_code', 'municipality_code', 'municipality', 'population']),
           unnest([count(cells[2]), count(cells[3]), count(cells[4]), count(cells[5])])
    FROM population_sheet
    WHERE row_index >= 2 AND regexp_full_match(cells[1], '[A-Z]{2}')
)
