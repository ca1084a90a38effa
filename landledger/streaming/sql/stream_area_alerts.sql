-- uses: territory_bounds
SELECT export_id, geocode, period,
       total::DOUBLE AS total_ha, low::DOUBLE AS low_ha, high::DOUBLE AS high_ha,
       CASE WHEN total <= low THEN 'too_small' ELSE 'too_large' END AS alert
FROM (
    SELECT export_id, geocode, period, coalesce(sum(area_ha), 0) AS total
    FROM transition_rows
    GROUP BY ALL
)
JOIN territory_bounds USING (geocode)
WHERE total <= low OR total >= high
