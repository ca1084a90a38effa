-- uses: population_peers
SELECT anchor_geocode, peer_rank, geocode, municipality
FROM population_peers JOIN municipalities ON geocode = peer_geocode
UNION ALL
SELECT geocode, 0, geocode, municipality FROM municipalities
