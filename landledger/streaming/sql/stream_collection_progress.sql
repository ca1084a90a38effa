-- uses: decades
SELECT geocode, count(DISTINCT period) AS decades, count(DISTINCT export_id) AS exports,
       min(first_arrival) AS started_at,
       CASE WHEN count(DISTINCT period) = 4 THEN max(first_arrival) END AS completed_at
FROM (
    SELECT *, min(loaded_at) OVER (PARTITION BY geocode, period) AS first_arrival
    FROM transition_rows JOIN decades USING (period)
)
GROUP BY geocode
