-- uses: group_members
SELECT geocode, municipality, state, population::BIGINT AS population,
       geocode IN (SELECT geocode FROM group_members WHERE anchor_geocode = 3500001)
           AS is_comparison_group
FROM municipalities
