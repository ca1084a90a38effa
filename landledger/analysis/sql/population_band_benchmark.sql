-- uses: urban_growth
WITH cities AS (SELECT * FROM urban_growth JOIN municipalities USING (geocode) WHERE year = 2025),
bands AS (
    SELECT own.geocode, own.growth_pct, count(other.geocode) AS band_size,
           CAST(sum(other.area_ha - other.first_ha) * 1000000 AS HUGEINT) AS gain,
           CAST(sum(other.first_ha) * 1000000 AS HUGEINT) AS base
    FROM cities AS own
    LEFT JOIN cities AS other
      ON other.state = own.state AND other.geocode <> own.geocode
     AND 10 * abs(other.population::BIGINT - own.population) <= 3 * own.population::BIGINT
    GROUP BY ALL
)
SELECT geocode, band_size, growth_pct,
       CAST((2000 * gain + sign(gain) * abs(base)) // nullif(2 * base, 0) AS DOUBLE) / 10
           AS band_growth_pct
FROM bands
