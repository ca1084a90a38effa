-- uses: urban_area_series, urban_growth_vs_peers, urban_origins_by_period, pasture_share_vs_peers
-- uses: pasture_to_urban_ranking, farm_composition_series, farm_transitions_by_period
-- One row for each row of the eight views: whose it is, its key within that, and its other values.
SELECT 'urban_area_series' AS view_name, geocode AS owner, NULL AS municipality, NULL AS period,
       area_ha AS hectares, [year::VARCHAR] AS row_key, []::VARCHAR[] AS others
FROM urban_area_series
UNION ALL
SELECT 'urban_growth_vs_peers', anchor_geocode, municipality, NULL, area_ha,
       [geocode::VARCHAR, year::VARCHAR], [growth_pct::VARCHAR]
FROM urban_growth_vs_peers
UNION ALL
SELECT 'urban_origins_by_period', geocode, NULL, period, area_ha, [period, origin_class], []
FROM urban_origins_by_period
UNION ALL
SELECT 'pasture_share_by_period', geocode, NULL, NULL, total_ha, [period],
       [pastagem_ha::VARCHAR, pastagem_pct::VARCHAR]
FROM pasture_share_by_period
UNION ALL
SELECT 'pasture_share_vs_peers', anchor_geocode, municipality, NULL, total_ha,
       [geocode::VARCHAR, period], [pastagem_ha::VARCHAR, pastagem_pct::VARCHAR]
FROM pasture_share_vs_peers
UNION ALL
SELECT 'pasture_to_urban_ranking', anchor_geocode, municipality, NULL, pastagem_to_urban_ha,
       [geocode::VARCHAR], [rank_absoluto::VARCHAR]
FROM pasture_to_urban_ranking
UNION ALL
SELECT 'farm_composition_series', geocode, NULL, NULL, area_ha, [class_name_en, year::VARCHAR],
       [class_name]
FROM farm_composition_series
UNION ALL
SELECT 'farm_transitions_by_period', geocode, NULL, period, area_ha,
       [period, origin_class, destination_class], []
FROM farm_transitions_by_period
