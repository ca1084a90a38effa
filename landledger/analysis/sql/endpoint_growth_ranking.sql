-- uses: group_members, urban_growth
WITH ends AS (SELECT * FROM urban_growth WHERE year = 2025)
SELECT geocode, first_ha::DOUBLE AS first_ha, area_ha::DOUBLE AS last_ha, growth_pct,
       CASE WHEN growth_pct IS NOT NULL THEN 1 + (
           SELECT count(*) FROM group_members JOIN ends AS other USING (geocode)
           WHERE anchor_geocode = own.geocode AND other.growth_pct > own.growth_pct
       ) END AS group_rank,
       CASE WHEN growth_pct IS NOT NULL THEN rank() OVER (ORDER BY growth_pct DESC NULLS LAST) END
           AS national_rank
FROM ends AS own
