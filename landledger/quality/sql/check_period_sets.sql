-- uses: decades
SELECT geocode, len(found) AS period_count,
       coalesce(array_to_string(
           list_sort([p FOR p IN wanted IF NOT list_contains(found, p)]), ','), '')
           AS missing_periods,
       coalesce(array_to_string(
           list_sort([p FOR p IN found IF NOT list_contains(wanted, p)]), ','), '')
           AS unexpected_periods,
       list_sort(found) = list_sort(wanted) AS passed
FROM (
    SELECT geocode, coalesce(list(DISTINCT period) FILTER (period IS NOT NULL), []) AS found,
           (SELECT list(period) FROM decades) AS wanted
    FROM municipalities LEFT JOIN transition_rows USING (geocode)
    GROUP BY geocode
)
