-- uses: positive_flows, decades
WITH RECURSIVE complete AS (
    SELECT * FROM positive_flows JOIN decades USING (period)
    QUALIFY count(DISTINCT period) OVER (PARTITION BY geocode) = 4
),
traced (geocode, origin_class, year, area_ha) AS (
    SELECT geocode, class_from, first_year, area_ha
    FROM complete
    WHERE period = '2015-2025' AND class_to = 'Área Urbanizada'
    UNION ALL
    SELECT t.geocode, coalesce(class_from, origin_class), year - 10,
           sum(t.area_ha * coalesce(backward_rate, 1))
    FROM traced AS t
    LEFT JOIN complete AS f
      ON f.geocode = t.geocode AND class_to = origin_class AND last_year = year
    WHERE year > 1985
    GROUP BY ALL
)
SELECT geocode, origin_class, area_ha FROM traced WHERE year = 1985 AND area_ha > 0
