-- uses: load_dim_class, classed_updates
SELECT class_name_en, class_name_pt, old_class_id IS NULL AS is_new, old_class_id,
       row_number() OVER (ORDER BY old_class_id NULLS LAST, class_name_en) AS class_id
FROM (SELECT class_name_en, class_id AS old_class_id FROM load_dim_class)
FULL JOIN (SELECT DISTINCT class_name_en FROM classed_updates) USING (class_name_en)
LEFT JOIN class_translations USING (class_name_en)
