-- uses: class_hierarchies
SELECT row_number() OVER (ORDER BY class_name_en) AS class_id,
       class_level_0, class_level_1, class_level_2, class_level_3, class_level_4,
       class_name_en, class_name_pt
FROM class_hierarchies LEFT JOIN class_translations USING (class_name_en)
WHERE is_chosen
