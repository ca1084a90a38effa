-- uses: staged_exports
SELECT geocode, municipality, period, class_from, class_to, area_ha
FROM transition_rows ANTI JOIN staged_exports USING (geocode, period)
UNION ALL
SELECT * FROM staged_exports
