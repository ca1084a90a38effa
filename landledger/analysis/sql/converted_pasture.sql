-- uses: new_urban_land
SELECT geocode, sum(area_ha) AS area_ha
FROM new_urban_land
WHERE class_from = 'Pastagem'
GROUP BY ALL
