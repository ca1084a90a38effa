-- uses: farm_transitions_by_period, decades
SELECT *
FROM farm_transitions_by_period
WHERE period IN (SELECT period FROM decades)
QUALIFY row_number() OVER (
    PARTITION BY geocode ORDER BY area_ha DESC, period, origin_class, destination_class
) = 1
