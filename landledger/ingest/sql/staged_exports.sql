-- uses: export_lines, export_paths, resolved_folders
SELECT geocode, municipality, period, class_from, class_to, area_ha
FROM export_lines JOIN export_paths USING (path) JOIN resolved_folders USING (slug)
WHERE NOT is_header AND period IS NOT NULL AND matches = 1
QUALIFY bool_and(is_sound AND area_ha IS NOT NULL) OVER (PARTITION BY path)
