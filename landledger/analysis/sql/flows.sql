-- uses: legend
SELECT *
FROM transition_rows
WHERE area_ha IS NOT NULL
  AND geocode IN (SELECT geocode FROM municipalities)
  AND class_from IN (SELECT class_name_pt FROM legend)
  AND class_to IN (SELECT class_name_pt FROM legend)
