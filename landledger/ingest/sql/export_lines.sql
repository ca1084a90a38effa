WITH raw AS (
    SELECT path, generate_subscripts(lines, 1) AS place,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM (
        SELECT path, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
        FROM transition_files
    )
),
split AS (
    SELECT path, row_number() OVER (PARTITION BY path ORDER BY place) = 1 AS is_header,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM raw
    WHERE line <> ''
)
SELECT path, is_header, fields[1] || '-' || fields[2] AS years,
       trim(fields[1], '"') AS class_from, trim(fields[2], '"') AS class_to,
       TRY_CAST(trim(fields[3]) AS DECIMAL(38, 6)) AS area_ha,
       len(fields) = 3 AND class_from <> '' AND class_to <> ''
           AND isfinite(TRY_CAST(trim(fields[3]) AS DOUBLE)) IS TRUE
           AND regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_sound
FROM split
