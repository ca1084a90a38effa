-- uses: new_urban_land
WITH sums AS (
    SELECT geocode, period, class_from, CAST(sum(area_ha) * 1000000 AS HUGEINT) AS part
    FROM new_urban_land
    GROUP BY ALL
)
SELECT geocode, period, class_from AS origin_class, part / 1e6 AS area_ha, whole / 1e6 AS total_ha,
       CAST((2000 * part + sign(part) * abs(whole)) // nullif(2 * whole, 0) AS DOUBLE) / 10
           AS share_pct
FROM (SELECT *, sum(part) OVER (PARTITION BY geocode, period) AS whole FROM sums)
