-- uses: urban_area_series, urban_growth_vs_peers, urban_origins_by_period, pasture_share_vs_peers
-- uses: pasture_to_urban_ranking, farm_composition_series, farm_transitions_by_period
SELECT 'urban_area_series' AS view_name, count(*) AS row_count, fsum(area_ha) AS hectares
FROM urban_area_series
UNION ALL SELECT 'urban_growth_vs_peers', count(*), fsum(area_ha) FROM urban_growth_vs_peers
UNION ALL SELECT 'urban_origins_by_period', count(*), fsum(area_ha) FROM urban_origins_by_period
UNION ALL SELECT 'pasture_share_by_period', count(*), fsum(total_ha) FROM pasture_share_by_period
UNION ALL SELECT 'pasture_share_vs_peers', count(*), fsum(total_ha) FROM pasture_share_vs_peers
UNION ALL SELECT 'farm_composition_series', count(*), fsum(area_ha) FROM farm_composition_series
UNION ALL
SELECT 'farm_transitions_by_period', count(*), fsum(area_ha) FROM farm_transitions_by_period
UNION ALL
SELECT 'pasture_to_urban_ranking', count(*), fsum(pastagem_to_urban_ha)
FROM pasture_to_urban_ranking
