-- uses: converted_pasture
SELECT geocode, municipality, area_ha::DOUBLE AS pastagem_to_urban_ha,
       rank() OVER (ORDER BY area_ha DESC) AS national_rank, count(*) OVER () AS ranked_total
FROM converted_pasture JOIN municipalities USING (geocode)
QUALIFY state = 'SP'
