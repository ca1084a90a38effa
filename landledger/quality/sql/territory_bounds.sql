SELECT geocode, max(low_ha) AS low, min(high_ha) AS high
FROM expectations
WHERE measure = 'territory_area'
GROUP BY ALL
