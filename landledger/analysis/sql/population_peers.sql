SELECT a.geocode AS anchor_geocode,
       row_number() OVER (
           PARTITION BY a.geocode ORDER BY abs(a.population::BIGINT - p.population), p.geocode
       ) AS peer_rank,
       p.geocode AS peer_geocode,
       abs(a.population::BIGINT - p.population) AS population_gap
FROM municipalities AS a
JOIN municipalities AS p ON p.state = a.state AND p.geocode <> a.geocode
QUALIFY peer_rank <= 5
