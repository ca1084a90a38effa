-- uses: flows, farm_classes
SELECT geocode, period, class_from, class_to, sum(area_ha) AS area_ha
FROM flows
WHERE class_from IN (SELECT label FROM farm_classes)
  AND class_to IN (SELECT label FROM farm_classes)
  AND class_from <> class_to
GROUP BY ALL
