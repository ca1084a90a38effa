-- uses: group_members, edition_places
WITH places AS (
    SELECT * FROM edition_places
    UNION ALL BY NAME
    SELECT * FROM municipalities WHERE geocode NOT IN (SELECT geocode FROM edition_places)
),
regrouped AS (
    SELECT a.geocode AS anchor_geocode, p.geocode
    FROM places AS a JOIN places AS p USING (state)
    QUALIFY row_number() OVER (
        PARTITION BY a.geocode
        ORDER BY p.geocode <> a.geocode, abs(a.population - p.population), p.geocode
    ) <= 6
)
SELECT anchor_geocode, geocode AS member_geocode, 'joined' AS movement
FROM regrouped ANTI JOIN group_members USING (anchor_geocode, geocode)
UNION ALL
SELECT anchor_geocode, geocode, 'left'
FROM group_members ANTI JOIN regrouped USING (anchor_geocode, geocode)
