-- uses: positive_flows
WITH RECURSIVE latest AS (SELECT * FROM positive_flows WHERE period = '2015-2025'),
cover (geocode, class_name, year, area_ha) AS (
    SELECT geocode, class_to, 2025, sum(area_ha) FROM latest GROUP BY ALL
    UNION ALL
    SELECT c.geocode, coalesce(class_to, class_name), year + 10,
           sum(c.area_ha * coalesce(forward_rate, 1))
    FROM cover AS c LEFT JOIN latest ON latest.geocode = c.geocode AND class_from = class_name
    WHERE year < 2055
    GROUP BY ALL
)
SELECT geocode, class_name, year, coalesce(area_ha, 0) AS area_ha
FROM (
    SELECT *, unnest(range(2035, 2065, 10)) AS year
    FROM (SELECT DISTINCT geocode, unnest([class_from, class_to]) AS class_name FROM latest)
)
LEFT JOIN cover USING (geocode, class_name, year)
