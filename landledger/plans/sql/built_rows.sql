-- uses: built_exports, sheet_cells, legend
-- One row for each row of the seven tables that a build writes.
SELECT 'staging_population' AS table_name, geocode, NULL::DECIMAL(38, 6) AS area_ha
FROM ingest_population
UNION ALL
SELECT 'staging_coverage', geocode, sum(area_ha)
FROM sheet_cells
GROUP BY geocode, municipality, state, year,
         class_level_0, class_level_1, class_level_2, class_level_3, class_level_4
UNION ALL
SELECT 'staging_transition', geocode, area_ha FROM built_exports
UNION ALL
SELECT 'dim_municipality', geocode, NULL FROM edition_places
UNION ALL
SELECT 'dim_class', NULL, NULL FROM classed_sheet WHERE class_name_en IS NOT NULL
GROUP BY class_name_en
UNION ALL
SELECT 'fact_coverage', geocode, sum(area_ha)
FROM sheet_cells SEMI JOIN edition_places USING (geocode)
WHERE class_name_en IS NOT NULL
GROUP BY geocode, class_name_en, year
UNION ALL
SELECT 'fact_transition', geocode, sum(area_ha)
FROM built_exports
WHERE class_from IN (SELECT class_name_pt FROM legend)
  AND class_to IN (SELECT class_name_pt FROM legend)
GROUP BY geocode, period, class_from, class_to
