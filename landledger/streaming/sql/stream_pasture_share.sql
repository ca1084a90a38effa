-- uses: new_urban_land
SELECT geocode, period, part / 1e6 AS pastagem_ha, whole / 1e6 AS total_ha,
       CAST((2000 * part + sign(part) * abs(whole)) // nullif(2 * whole, 0) AS DOUBLE) / 10
           AS pastagem_pct
FROM (
    SELECT geocode, period,
           CAST(sum(area_ha) FILTER (class_from = 'Pastagem') * 1000000 AS HUGEINT) AS part,
           CAST(sum(area_ha) * 1000000 AS HUGEINT) AS whole
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM new_urban_land)
    GROUP BY ALL
)
