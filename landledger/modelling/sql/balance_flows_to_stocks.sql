-- uses: positive_flows, decades, stocks
WITH RECURSIVE targets AS (
    SELECT geocode, class_name_pt AS label, year, area_ha::DOUBLE AS stock
    FROM stocks JOIN class_translations USING (class_name_en)
    WHERE area_ha > 0
),
scaled AS (
    SELECT f.geocode, period, class_from, class_to, area_ha, area_ha AS balanced_ha,
           s.stock AS start_stock, e.stock AS end_stock, 0 AS step
    FROM positive_flows AS f
    JOIN decades USING (period)
    LEFT JOIN targets AS s ON s.geocode = f.geocode AND s.label = class_from AND s.year = first_year
    LEFT JOIN targets AS e ON e.geocode = f.geocode AND e.label = class_to AND e.year = last_year
    UNION ALL
    SELECT * REPLACE (
        balanced_ha * coalesce(if(
            step % 2 = 0,
            start_stock / sum(balanced_ha) OVER (PARTITION BY geocode, period, class_from),
            end_stock / sum(balanced_ha) OVER (PARTITION BY geocode, period, class_to)
        ), 1) AS balanced_ha,
        step + 1 AS step
    )
    FROM scaled
    WHERE step < 40
)
SELECT geocode, period, class_from, class_to, area_ha, balanced_ha FROM scaled WHERE step = 40
