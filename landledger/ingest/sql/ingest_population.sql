SELECT sheet_id, row_index, state, uf_code, municipality_code,
       uf_code * 100000 + municipality_code AS geocode, municipality, population
FROM (
    SELECT sheet_id, row_index::BIGINT AS row_index, cells[1] AS state, cells[4] AS municipality,
           [TRY_CAST(regexp_extract(cell, '^ *([0-9]{1,9})(\.[0-9]*)? *$', 1) AS BIGINT)
            FOR cell IN cells] AS numbers,
           numbers[2] AS uf_code, numbers[3] AS municipality_code, numbers[5] AS population
    FROM population_sheet
)
WHERE row_index >= 2 AND regexp_full_match(state, '[A-Z]{2}') AND municipality <> ''
  AND uf_code + municipality_code + population IS NOT NULL
