-- uses: classed_sheet
SELECT *,
       row_number() OVER (
           PARTITION BY class_name_en
           ORDER BY class_level_0 NULLS FIRST, class_level_1 NULLS FIRST, class_level_2 NULLS FIRST,
                    class_level_3 NULLS FIRST, class_level_4 NULLS FIRST
       ) = 1 AS is_chosen
FROM (
    SELECT class_name_en, class_level_0, class_level_1, class_level_2, class_level_3, class_level_4,
           count(*) AS sheet_rows, count(DISTINCT geocode) AS geocodes
    FROM classed_sheet
    WHERE class_name_en IS NOT NULL
    GROUP BY ALL
)
