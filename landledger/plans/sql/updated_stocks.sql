-- uses: stocks, classed_updates
SELECT geocode, class_name_en, year, area_ha
FROM (
    SELECT geocode, class_name_en, year, area_ha, issued_at
    FROM classed_updates SEMI JOIN municipalities USING (geocode)
    UNION ALL
    SELECT geocode, class_name_en, year, area_ha, NULL FROM stocks
)
QUALIFY row_number() OVER (
    PARTITION BY geocode, class_name_en, year ORDER BY issued_at DESC NULLS LAST, area_ha DESC
) = 1
