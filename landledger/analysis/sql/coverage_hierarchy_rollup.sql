-- uses: sheet_cells
WITH labelled AS (
    SELECT m.state, year, area_ha, unnest(range(5)) AS class_level,
           unnest([class_level_0,
                   coalesce(class_level_1, class_level_0),
                   coalesce(class_level_2, class_level_1, class_level_0),
                   coalesce(class_level_3, class_level_2, class_level_1, class_level_0),
                   class_name_en]) AS label
    FROM sheet_cells JOIN municipalities AS m USING (geocode)
)
SELECT state, class_level, label, year, total::DOUBLE AS area_ha,
       total / nullif(sum(total) OVER (PARTITION BY state, class_level, year), 0) AS area_share
FROM (
    SELECT state, class_level, label, year, sum(area_ha) AS total
    FROM labelled
    WHERE label IS NOT NULL
    GROUP BY ALL
)
