-- uses: farm_composition_series
SELECT geocode, year,
       max(area_ha) FILTER (class_name_en = '3.1. Pasture') AS pasture_ha,
       max(area_ha) FILTER (class_name_en = '3.2.1.2. Sugar cane') AS cane_ha,
       max(area_ha) FILTER (class_name_en = '3.2.1.1. Soybean') AS soybean_ha,
       max(area_ha) FILTER (class_name_en = '3.2.2.1. Coffee') AS coffee_ha,
       max(area_ha) FILTER (class_name_en = '3.2.2.2. Citrus') AS citrus_ha,
       max(area_ha) FILTER (class_name_en = '3.3. Forest Plantation') AS plantation_ha,
       max(area_ha) FILTER (class_name_en = '3.4. Mosaic of Uses') AS mosaic_ha
FROM farm_composition_series
GROUP BY ALL
