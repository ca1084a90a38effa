-- uses: staged_exports
WITH attempts AS (
    SELECT attempt, attempt > 1 OR NOT EXISTS (
        SELECT * FROM export_paths JOIN resolved_folders USING (slug)
        WHERE matches <> 1 OR period IS NOT NULL AND path IN (
            SELECT path FROM export_lines WHERE NOT is_header AND NOT is_sound
        )
    ) AS committed
    FROM range(1, 4) AS numbers (attempt)
),
totals AS (
    SELECT true AS committed, count(*) AS row_count, sum(area_ha) AS area_ha FROM staged_exports
    UNION ALL
    SELECT false, count(*), sum(area_ha) FROM transition_rows
)
SELECT attempt, committed, row_count, area_ha::DOUBLE AS area_ha
FROM attempts JOIN totals USING (committed)
