-- uses: flows
SELECT state, period, class_from, class_to, total::DOUBLE AS area_ha, geocodes,
       total / nullif(sum(total) OVER (PARTITION BY state, period, class_from), 0) AS origin_share
FROM (
    SELECT state, period, class_from, class_to, sum(area_ha) AS total,
           count(DISTINCT geocode) AS geocodes
    FROM flows JOIN municipalities USING (geocode)
    GROUP BY ALL
)
