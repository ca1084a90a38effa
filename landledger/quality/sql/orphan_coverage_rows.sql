-- uses: staged_series
SELECT geocode, municipality, class_name, unnest(range(1985, 2026)) AS year
FROM staged_series ANTI JOIN municipalities USING (geocode)
