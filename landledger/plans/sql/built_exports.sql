-- uses: edition_places, export_lines, export_paths
SELECT geocode, period, class_from, class_to, area_ha
FROM export_lines
JOIN export_paths USING (path)
JOIN (
    SELECT slug, min(geocode) AS geocode
    FROM city_folders JOIN edition_places USING (municipality, state)
    GROUP BY slug
    HAVING count(*) = 1
) USING (slug)
WHERE NOT is_header AND period IS NOT NULL
QUALIFY bool_and(is_sound AND area_ha IS NOT NULL) OVER (PARTITION BY path)
