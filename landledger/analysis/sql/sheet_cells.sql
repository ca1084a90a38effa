-- uses: classed_sheet
SELECT geocode, municipality, state, class_name_en,
       class_level_0, class_level_1, class_level_2, class_level_3, class_level_4,
       CAST(substr(heading, 2) AS BIGINT) AS year, coalesce(cell, 0) AS area_ha
FROM classed_sheet UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^y[0-9]{4}$')))
