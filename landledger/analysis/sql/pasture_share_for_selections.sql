-- uses: pasture_share_vs_peers
SELECT selection_id, geocode, municipality, shares.period, pastagem_ha, total_ha, pastagem_pct
FROM dashboard_selections JOIN pasture_share_vs_peers AS shares USING (anchor_geocode)
WHERE cities IS NULL OR list_contains(cities, municipality)
