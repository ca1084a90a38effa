-- uses: pasture_share_by_period, decades
SELECT municipality,
       avg(pastagem_pct) FILTER (period = '1985-1995') AS pct_1985_1995,
       avg(pastagem_pct) FILTER (period = '1995-2005') AS pct_1995_2005,
       avg(pastagem_pct) FILTER (period = '2005-2015') AS pct_2005_2015,
       avg(pastagem_pct) FILTER (period = '2015-2025') AS pct_2015_2025
FROM pasture_share_by_period JOIN municipalities USING (geocode) JOIN decades USING (period)
WHERE pastagem_pct IS NOT NULL
GROUP BY ALL
