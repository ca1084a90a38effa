-- uses: answer_rows, publish_analysis_views
SELECT selection_id, v.view_name, max(a.period) AS period, count(a.owner) AS row_count,
       fsum(a.hectares) AS hectares
FROM (
    SELECT *, unnest((SELECT list(view_name) FROM publish_analysis_views)) AS view_name
    FROM dashboard_selections
) AS v
LEFT JOIN (
    SELECT *, min(period) OVER (PARTITION BY view_name, owner) AS first_period FROM answer_rows
) AS a
  ON a.view_name = v.view_name AND a.owner = v.anchor_geocode
 AND (a.municipality IS NULL OR cities IS NULL OR list_contains(cities, a.municipality))
 AND (a.period IS NULL OR a.period = coalesce(v.period, first_period))
GROUP BY ALL
