-- uses: classed_updates
SELECT geocode, class_name_en, year, area_ha::DOUBLE AS area_ha, issued_at,
       count(*) OVER figure AS deliveries
FROM classed_updates
WHERE geocode IN (SELECT geocode FROM municipalities)
WINDOW figure AS (PARTITION BY geocode, class_name_en, year)
QUALIFY row_number() OVER (figure ORDER BY issued_at DESC, classed_updates.area_ha DESC) = 1
