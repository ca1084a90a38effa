-- uses: new_urban_land
SELECT ['state_period', 'state', 'period', 'all'][grouping(state, period) + 1] AS grain,
       state, period,
       CAST(sum(area_ha) FILTER (class_from = 'Pastagem') AS DOUBLE) AS pastagem_ha,
       CAST(sum(area_ha) AS DOUBLE) AS total_ha,
       100 * pastagem_ha / nullif(total_ha, 0) AS pastagem_pct
FROM new_urban_land JOIN municipalities USING (geocode)
GROUP BY CUBE (state, period)
HAVING count(*) > 0
