-- uses: sheet_cells
SELECT geocode, class_name_en, year, sum(area_ha) AS area_ha
FROM sheet_cells
WHERE class_name_en IS NOT NULL AND geocode IN (SELECT geocode FROM municipalities)
GROUP BY ALL
