SELECT exported_at::DATE AS export_day, state, count(*) AS row_count,
       count(*) FILTER (loaded_at > exported_at + INTERVAL 24 HOURS) AS late_rows,
       coalesce(sum(area_ha), 0)::DOUBLE AS area_ha
FROM transition_rows JOIN municipalities USING (geocode)
GROUP BY ALL
