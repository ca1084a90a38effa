-- uses: class_hierarchies
SELECT * RENAME (class_name_en AS class_name)
FROM class_hierarchies
QUALIFY count(*) OVER (PARTITION BY class_name_en) > 1
