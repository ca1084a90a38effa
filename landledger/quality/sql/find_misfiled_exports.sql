WITH contents AS (
    SELECT geocode, period, list_sort(list(DISTINCT (class_from, class_to, area_ha))) AS content
    FROM transition_rows
    WHERE class_from IS NOT NULL AND class_to IS NOT NULL AND area_ha IS NOT NULL
    GROUP BY ALL
)
SELECT own.geocode, period, count(*) AS twins, min(twin.geocode) AS first_twin,
       len(content) AS triples
FROM contents AS own JOIN contents AS twin USING (period, content)
WHERE twin.geocode <> own.geocode
GROUP BY ALL
