SELECT first_year || '-' || (first_year + 10) AS period, first_year, first_year + 10 AS last_year
FROM range(1985, 2025, 10) AS starts (first_year)
