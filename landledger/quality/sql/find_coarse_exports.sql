-- uses: urban_area_series, decades
SELECT export_id, e.geocode, period, area_ha AS urban_ha, line_count, len(labels) AS label_count
FROM (
    SELECT export_id, geocode, period, count(*) AS line_count,
           list_distinct(list(class_from) || list(class_to)) AS labels
    FROM transition_rows
    GROUP BY ALL
) AS e
JOIN decades USING (period)
JOIN urban_area_series AS u ON u.geocode = e.geocode AND u.year = last_year
WHERE area_ha > 0 AND NOT list_contains(labels, 'Área Urbanizada')
