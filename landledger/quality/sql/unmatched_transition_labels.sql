-- uses: legend
SELECT side, label,
       if(label IN (SELECT class_name_pt FROM class_translations),
          'class_not_in_coverage', 'untranslated') AS reason,
       count(*) AS row_count, count(DISTINCT geocode) AS geocodes, sum(area_ha)::DOUBLE AS area_ha
FROM (
    SELECT 'from' AS side, class_from AS label, geocode, area_ha FROM transition_rows
    UNION ALL
    SELECT 'to', class_to, geocode, area_ha FROM transition_rows
)
WHERE label IS NOT NULL AND label NOT IN (SELECT class_name_pt FROM legend)
GROUP BY side, label
