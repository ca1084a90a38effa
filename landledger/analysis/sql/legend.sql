-- uses: classed_sheet
SELECT class_name_en, class_name_pt
FROM class_translations
WHERE class_name_en IN (SELECT class_name_en FROM classed_sheet)
