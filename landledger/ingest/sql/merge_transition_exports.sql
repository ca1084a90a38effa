-- uses: staged_exports
WITH stored AS (
    SELECT geocode, period, count(*) AS n, sum(area_ha) AS ha FROM transition_rows GROUP BY ALL
),
offered AS (
    SELECT geocode, period, count(*) AS n, sum(area_ha) AS ha FROM staged_exports GROUP BY ALL
)
SELECT geocode, period,
       CASE WHEN offered.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(stored.n, 0) AS old_rows, coalesce(offered.n, stored.n) AS row_count,
       coalesce(offered.ha, stored.ha)::DOUBLE AS area_ha
FROM stored FULL JOIN offered USING (geocode, period)
