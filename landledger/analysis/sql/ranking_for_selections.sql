-- uses: pasture_to_urban_ranking
SELECT selection_id, geocode, municipality, pastagem_to_urban_ha, rank_absoluto
FROM dashboard_selections JOIN pasture_to_urban_ranking USING (anchor_geocode)
WHERE cities IS NULL OR list_contains(cities, municipality)
