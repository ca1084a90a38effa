-- uses: urban_growth
SELECT geocode, municipality,
       string_agg(
           year || ':' || if(tenths < 0, '-', '') || (abs(tenths) // 10) || '.' || abs(tenths) % 10,
           ',' ORDER BY year
       ) AS series
FROM urban_growth JOIN municipalities USING (geocode)
GROUP BY ALL
