-- uses: urban_origins_by_period, farm_transitions_by_period
WITH panels AS (
    SELECT 'urban_origins' AS panel, 'Área Urbanizada' AS destination_class, *
    FROM urban_origins_by_period
    UNION ALL BY NAME
    SELECT 'farm_transitions' AS panel, * FROM farm_transitions_by_period
)
SELECT selection_id, panel, p.period, origin_class, destination_class, area_ha
FROM dashboard_selections AS s
JOIN (SELECT *, min(period) OVER (PARTITION BY geocode, panel) AS earliest FROM panels) AS p
  ON p.geocode = s.anchor_geocode
WHERE p.period = coalesce(s.period, p.earliest)
