-- uses: stocks
SELECT * REPLACE (area_ha::DOUBLE AS area_ha) FROM stocks
