-- uses: flows, decades
SELECT geocode, period, class_from AS origin_class,
       available::DOUBLE AS available_ha, urbanised::DOUBLE AS urbanised_ha,
       urbanised / nullif(available, 0) AS urbanised_share,
       urbanised / nullif(available, 0)
           / nullif(sum(urbanised) OVER land / nullif(sum(available) OVER land, 0), 0) AS preference
FROM (
    SELECT geocode, period, class_from, sum(area_ha) AS available,
           coalesce(sum(area_ha) FILTER (class_to = 'Área Urbanizada'), 0) AS urbanised
    FROM flows JOIN decades USING (period)
    WHERE class_from <> 'Área Urbanizada'
    GROUP BY ALL
)
WINDOW land AS (PARTITION BY geocode, period)
