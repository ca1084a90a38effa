-- uses: stocks
-- Percentages are worked out in whole millionths of a hectare, so that no digit is lost.
SELECT geocode, year, area_ha, first_ha,
       (2000 * gain + sign(gain) * abs(base)) // nullif(2 * base, 0) AS tenths,
       tenths / 10 AS growth_pct
FROM (
    SELECT s.geocode, s.year, s.area_ha, b.area_ha AS first_ha,
           CAST((s.area_ha - b.area_ha) * 1000000 AS HUGEINT) AS gain,
           CAST(b.area_ha * 1000000 AS HUGEINT) AS base
    FROM stocks AS s
    JOIN (
        SELECT geocode, class_name_en, arg_min(area_ha, year) AS area_ha FROM stocks GROUP BY ALL
    ) AS b USING (geocode, class_name_en)
    WHERE class_name_en = '4.2. Urban Area'
)
