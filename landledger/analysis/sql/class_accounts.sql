-- uses: flows
SELECT geocode, period, class_name,
       coalesce(sum(area_ha) FILTER (entry = 'kept'), 0) AS kept_ha,
       coalesce(sum(area_ha) FILTER (entry = 'gained'), 0) AS gained_ha,
       coalesce(sum(area_ha) FILTER (entry = 'lost'), 0) AS lost_ha,
       gained_ha - lost_ha AS net_ha
FROM (
    SELECT *, class_from AS class_name, if(class_from = class_to, 'kept', 'lost') AS entry
    FROM flows
    UNION ALL
    SELECT *, class_to, 'gained' FROM flows WHERE class_from <> class_to
)
GROUP BY geocode, period, class_name
