-- uses: classed_sheet
SELECT DISTINCT geocode, municipality, state, class_name_en AS class_name,
       class_level_0, class_level_1, class_level_2, class_level_3, class_level_4
FROM classed_sheet
