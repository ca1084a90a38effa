-- uses: group_members, converted_pasture
SELECT anchor_geocode, count(*) AS group_size, count(area_ha) AS converting_members,
       sum(area_ha)::DOUBLE AS group_total_ha
FROM group_members LEFT JOIN converted_pasture USING (geocode)
GROUP BY ALL
