-- uses: pasture_share_by_period, urban_origin_mix, decades
WITH shares AS (SELECT * FROM pasture_share_by_period JOIN decades USING (period)),
leaders AS (
    SELECT geocode, period, first(origin_class ORDER BY area_ha DESC, origin_class) AS main_origin
    FROM urban_origin_mix
    GROUP BY ALL
)
SELECT later.geocode, later.period, later.pastagem_pct,
       round(later.pastagem_pct - earlier.pastagem_pct, 1) AS change_points, main_origin
FROM shares AS later
JOIN leaders USING (geocode, period)
LEFT JOIN shares AS earlier
  ON earlier.geocode = later.geocode AND earlier.last_year = later.first_year
