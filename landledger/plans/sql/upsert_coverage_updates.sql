-- uses: stocks, latest_updates
SELECT geocode, class_name_en, year, coalesce(u.area_ha, s.area_ha::DOUBLE) AS area_ha,
       s.area_ha::DOUBLE AS previous_ha,
       CASE WHEN u.area_ha IS NULL THEN 'kept' WHEN s.area_ha IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM stocks AS s FULL JOIN latest_updates AS u USING (geocode, class_name_en, year)
