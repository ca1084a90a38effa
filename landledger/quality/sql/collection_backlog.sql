-- uses: flag_data_availability, group_members, staged_exports
WITH refused AS (
    SELECT DISTINCT geocode, period, 'refused' AS status
    FROM export_lines JOIN export_paths USING (path) JOIN resolved_folders USING (slug)
    WHERE NOT is_header AND NOT (is_sound AND area_ha IS NOT NULL)
)
SELECT geocode, municipality, period, count(*) AS waiting_groups,
       count(*) FILTER (missing = 1) AS completed_groups, coalesce(status, 'absent') AS status
FROM (
    SELECT *, count(*) OVER (PARTITION BY anchor_geocode, period) AS missing
    FROM (SELECT * FROM flag_data_availability ANTI JOIN staged_exports USING (geocode, period))
    JOIN group_members USING (geocode)
    WHERE NOT dado_disponivel
)
LEFT JOIN refused USING (geocode, period)
GROUP BY ALL
