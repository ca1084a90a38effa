-- uses: new_urban_land, decades
SELECT geocode, decade_count AS decades, part / 1e6 AS pastagem_ha, whole / 1e6 AS total_ha,
       CAST((2000 * part + sign(part) * abs(whole)) // nullif(2 * whole, 0) AS DOUBLE) / 10
           AS pastagem_pct
FROM (
    SELECT geocode, count(DISTINCT period) AS decade_count,
           CAST(sum(area_ha) FILTER (class_from = 'Pastagem') * 1000000 AS HUGEINT) AS part,
           CAST(sum(area_ha) * 1000000 AS HUGEINT) AS whole
    FROM new_urban_land JOIN decades USING (period)
    GROUP BY ALL
)
