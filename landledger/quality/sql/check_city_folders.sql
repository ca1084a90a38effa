-- uses: resolved_folders, export_paths
SELECT slug, geocode, matches, count(period) AS csv_files,
       CASE WHEN count(path) = 0 THEN 'no_folder' WHEN matches = 0 THEN 'unknown_city'
            WHEN matches > 1 THEN 'ambiguous_city' WHEN count(period) = 0 THEN 'empty_folder'
            ELSE 'ok' END AS status
FROM resolved_folders LEFT JOIN export_paths USING (slug)
GROUP BY slug, geocode, matches
