-- uses: export_lines, export_paths
SELECT path,
       CASE WHEN period IS NULL THEN 'ignored' WHEN lines = 0 THEN 'empty'
            WHEN data = 0 THEN 'header_only' WHEN bad > 0 THEN 'bad_lines'
            WHEN header_years IS DISTINCT FROM period THEN 'wrong_years' ELSE 'ok' END AS status,
       CASE WHEN period IS NOT NULL THEN data END AS data_lines,
       CASE WHEN period IS NOT NULL THEN bad END AS bad_lines
FROM (
    SELECT path, period, count(is_header) AS lines, count(*) FILTER (NOT is_header) AS data,
           count(*) FILTER (NOT is_header AND NOT is_sound) AS bad,
           max(years) FILTER (is_header) AS header_years
    FROM export_paths LEFT JOIN export_lines USING (path)
    GROUP BY ALL
)
