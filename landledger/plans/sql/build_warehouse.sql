-- uses: built_rows
SELECT name AS table_name, count(built_rows.table_name) AS row_count,
       CASE WHEN name <> 'dim_class' THEN count(DISTINCT geocode) END AS geocodes,
       sum(area_ha)::DOUBLE AS area_ha
FROM unnest(['staging_population', 'staging_coverage', 'staging_transition', 'dim_municipality',
             'dim_class', 'fact_coverage', 'fact_transition']) AS names (name)
LEFT JOIN built_rows ON built_rows.table_name = name
GROUP BY name
