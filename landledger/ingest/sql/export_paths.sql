SELECT path, nullif(regexp_extract(path, '^[^/]+/([^/]+)\.csv$', 1), '') AS period,
       CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) END AS slug
FROM transition_files
