-- uses: edition_places
SELECT geocode, municipality, state, population::BIGINT AS population, false AS is_new
FROM municipalities
UNION ALL
SELECT *, true FROM edition_places WHERE geocode NOT IN (SELECT geocode FROM municipalities)
