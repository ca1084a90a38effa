-- uses: urban_area_series
SELECT geocode, count(*) AS years_used, exp(regr_slope(ln(area_ha), year - 2035)) AS yearly_factor,
       exp(regr_intercept(ln(area_ha), year - 2035)) AS projected_2035_ha
FROM urban_area_series
WHERE area_ha > 0
GROUP BY geocode
HAVING count(*) >= 2
