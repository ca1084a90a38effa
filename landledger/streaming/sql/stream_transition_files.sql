-- uses: staged_exports
SELECT geocode, period, count(*) AS row_count, sum(area_ha)::DOUBLE AS area_ha
FROM staged_exports
GROUP BY ALL
