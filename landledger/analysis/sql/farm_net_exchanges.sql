-- uses: farm_shifts
SELECT geocode, period, class_from AS losing_class, class_to AS gaining_class,
       sum(there)::DOUBLE AS gross_ha, sum(back)::DOUBLE AS returned_ha,
       sum(there - back)::DOUBLE AS net_ha
FROM (
    SELECT geocode, period, class_from, class_to, area_ha AS there, 0 AS back FROM farm_shifts
    UNION ALL
    SELECT geocode, period, class_to, class_from, 0, area_ha FROM farm_shifts
)
GROUP BY ALL
HAVING sum(there) > sum(back)
