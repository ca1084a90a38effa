-- uses: flows
SELECT geocode, period, class_from, class_to, area_ha,
       area_ha / sum(area_ha) OVER (PARTITION BY geocode, period, class_from) AS forward_rate,
       area_ha / sum(area_ha) OVER (PARTITION BY geocode, period, class_to) AS backward_rate
FROM (
    SELECT geocode, period, class_from, class_to, sum(area_ha)::DOUBLE AS area_ha
    FROM flows
    WHERE area_ha > 0
    GROUP BY ALL
)
