-- uses: extend_dim_class
SELECT class_name_en, class_name_pt FROM extend_dim_class WHERE class_name_pt IS NOT NULL
