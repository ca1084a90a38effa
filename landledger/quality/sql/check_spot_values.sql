-- uses: stocks
SELECT rule_id, measure, found::DOUBLE AS observed,
       if(measure = 'class_area',
          found IS NOT NULL AND (found > low_ha) IS NOT FALSE AND (found < high_ha) IS NOT FALSE,
          (found = expected) IS TRUE) AS passed
FROM (
    SELECT e.*,
           CASE measure WHEN 'population' THEN m.population WHEN 'class_area' THEN s.area_ha
                ELSE coalesce(t.periods, 0) END AS found
    FROM expectations AS e
    LEFT JOIN municipalities AS m ON m.geocode = e.geocode
    LEFT JOIN stocks AS s
      ON s.geocode = e.geocode AND s.class_name_en = e.class_name AND s.year = e.year
    LEFT JOIN (
        SELECT geocode, count(DISTINCT period) AS periods FROM transition_rows GROUP BY ALL
    ) AS t ON t.geocode = e.geocode
    WHERE measure IN ('population', 'period_count', 'class_area')
)
