-- uses: class_accounts, stocks, decades
WITH urban AS (SELECT * FROM stocks WHERE class_name_en = '4.2. Urban Area'),
changes AS (
    SELECT f.geocode, period, flow, coalesce(at_end.area_ha - at_start.area_ha, 0) AS stock
    FROM (
        SELECT geocode, period,
               coalesce(sum(net_ha) FILTER (class_name = 'Área Urbanizada'), 0) AS flow
        FROM class_accounts
        GROUP BY ALL
    ) AS f
    JOIN decades USING (period)
    LEFT JOIN urban AS at_start ON at_start.geocode = f.geocode AND at_start.year = first_year
    LEFT JOIN urban AS at_end ON at_end.geocode = f.geocode AND at_end.year = last_year
)
SELECT geocode, period, flow::DOUBLE AS flow_change_ha, stock::DOUBLE AS stock_change_ha,
       (flow - stock)::DOUBLE AS gap_ha, abs(flow - stock) <= 1 AS agrees
FROM changes
