-- uses: flows
SELECT * FROM flows WHERE class_to = 'Área Urbanizada' AND class_from <> class_to
