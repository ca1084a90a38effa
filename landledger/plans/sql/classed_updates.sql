SELECT geocode, year::BIGINT AS year, area_ha, issued_at,
       coalesce(class_level_4, class_level_3, class_level_2, class_level_1, class_level_0)
           AS class_name_en
FROM coverage_updates
