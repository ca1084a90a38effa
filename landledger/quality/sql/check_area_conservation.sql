-- uses: flows, territory_bounds
SELECT geocode, period, total::DOUBLE AS total_ha, low::DOUBLE AS low_ha, high::DOUBLE AS high_ha,
       CASE WHEN low IS NULL AND high IS NULL THEN 'unchecked' WHEN total <= low THEN 'too_small'
            WHEN total >= high THEN 'too_large' ELSE 'ok' END AS status
FROM (SELECT geocode, period, sum(area_ha) AS total FROM flows GROUP BY ALL)
LEFT JOIN territory_bounds USING (geocode)
