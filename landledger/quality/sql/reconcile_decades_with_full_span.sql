-- uses: class_accounts, decades
WITH complete AS (
    SELECT *
    FROM class_accounts
    WHERE period = '1985-2025' OR period IN (SELECT period FROM decades)
    QUALIFY count(DISTINCT period) OVER (PARTITION BY geocode) = 5
)
SELECT geocode, class_name, stepwise::DOUBLE AS decades_net_ha, direct::DOUBLE AS direct_net_ha,
       (stepwise - direct)::DOUBLE AS gap_ha, abs(stepwise - direct) <= 1 AS agrees
FROM (
    SELECT geocode, class_name,
           coalesce(sum(net_ha) FILTER (period <> '1985-2025'), 0) AS stepwise,
           coalesce(sum(net_ha) FILTER (period = '1985-2025'), 0) AS direct
    FROM complete
    GROUP BY ALL
)
