-- uses: group_members, urban_growth
SELECT anchor_geocode, year,
       max(growth_pct) FILTER (peer_rank = 0) AS anchor_pct,
       max(growth_pct) FILTER (peer_rank = 1) AS peer1_pct,
       max(growth_pct) FILTER (peer_rank = 2) AS peer2_pct,
       max(growth_pct) FILTER (peer_rank = 3) AS peer3_pct,
       max(growth_pct) FILTER (peer_rank = 4) AS peer4_pct,
       max(growth_pct) FILTER (peer_rank = 5) AS peer5_pct
FROM group_members JOIN urban_growth USING (geocode)
GROUP BY ALL
