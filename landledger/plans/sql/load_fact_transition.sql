-- uses: flows
SELECT geocode, period, origin.class_name_en AS class_from_en,
       destination.class_name_en AS class_to_en, sum(area_ha)::DOUBLE AS area_ha
FROM flows
JOIN class_translations AS origin ON origin.class_name_pt = class_from
JOIN class_translations AS destination ON destination.class_name_pt = class_to
GROUP BY ALL
