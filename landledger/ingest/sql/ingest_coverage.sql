-- uses: sheet_cells
SELECT geocode, municipality, state,
       class_level_0, class_level_1, class_level_2, class_level_3, class_level_4,
       year, sum(area_ha)::DOUBLE AS area_ha
FROM sheet_cells
GROUP BY ALL
