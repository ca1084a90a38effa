-- uses: refreshed_answer_rows, answer_rows
SELECT view_name, owner AS geocode,
       count(*) FILTER (b.others IS NULL) AS added_rows,
       count(*) FILTER (a.others IS NULL) AS removed_rows,
       count(*) FILTER (a.hectares <> b.hectares OR a.others::VARCHAR <> b.others::VARCHAR)
           AS changed_rows,
       count(*) FILTER (a.hectares = b.hectares AND a.others::VARCHAR = b.others::VARCHAR)
           AS kept_rows,
       fsum(a.hectares) AS hectares
FROM answer_rows AS b FULL JOIN refreshed_answer_rows AS a USING (view_name, owner, row_key)
GROUP BY ALL
