SELECT slug, municipality, count(geocode) AS matches,
       CASE WHEN count(geocode) = 1 THEN min(geocode) END AS geocode
FROM city_folders LEFT JOIN municipalities USING (municipality, state)
GROUP BY slug, municipality
