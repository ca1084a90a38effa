-- uses: staged_exports
SELECT * REPLACE (area_ha::DOUBLE AS area_ha) FROM staged_exports
