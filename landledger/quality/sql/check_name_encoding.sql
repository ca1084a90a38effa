WITH accented AS (
    SELECT geocode, municipality AS name,
           array_to_string(
               [chr(CAST('0x' || byte AS INTEGER))
                FOR byte IN regexp_extract_all(hex(encode(municipality)), '..')], ''
           ) AS garbled
    FROM municipalities
    WHERE regexp_matches(municipality, '[^\x00-\x7F]')
)
SELECT geocode, name AS municipality,
       CASE WHEN bool_or(s.municipality = name) THEN 'ok'
            WHEN bool_or(nfc_normalize(s.municipality) = nfc_normalize(name)) THEN 'decomposed'
            WHEN bool_or(s.municipality = garbled) THEN 'garbled'
            ELSE 'missing' END AS status,
       count(*) FILTER (s.municipality <> name) AS differing_rows
FROM accented LEFT JOIN coverage_sheet AS s USING (geocode)
GROUP BY geocode, name
