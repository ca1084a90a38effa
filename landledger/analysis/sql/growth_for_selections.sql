-- uses: urban_growth_vs_peers
SELECT selection_id, geocode, municipality, year, area_ha, growth_pct
FROM dashboard_selections JOIN urban_growth_vs_peers USING (anchor_geocode)
WHERE cities IS NULL OR list_contains(cities, municipality)
