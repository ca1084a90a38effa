-- uses: stocks, classed_updates
SELECT geocode, year, offered_rows, status,
       coalesce(facts_before, 0) + if(status = 'appended', offered_rows, 0) AS stored_rows
FROM (
    SELECT geocode, year, count(*) AS offered_rows,
           CASE WHEN geocode NOT IN (SELECT geocode FROM municipalities) THEN 'unknown_geocode'
                WHEN count(stocks.area_ha) > 0 THEN 'key_exists'
                WHEN count(DISTINCT class_name_en) < count(*) THEN 'repeated_key'
                ELSE 'appended' END AS status
    FROM classed_updates LEFT JOIN stocks USING (geocode, class_name_en, year)
    GROUP BY geocode, year
)
LEFT JOIN (SELECT geocode, year, count(*) AS facts_before FROM stocks GROUP BY ALL)
    USING (geocode, year)
