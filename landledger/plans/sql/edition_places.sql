-- uses: ingest_population
SELECT geocode, municipality, state, population
FROM ingest_population
QUALIFY row_number() OVER (PARTITION BY geocode ORDER BY sheet_id, row_index) = 1
