SELECT count(*) AS total_rows,
    (SELECT count(*) FROM raw_launches) - count(*) AS dropped_rows,
    min(year) AS first_year,
    max(year) AS last_year,
    count(DISTINCT rocket_family) AS unique_rocket_families,
    count(DISTINCT launch_site) AS unique_launch_sites,
    count(DISTINCT country) AS unique_countries,
    round_even(10000 * sum(mission_success) / count(*), 0) / 10000 AS success_rate_overall,
    round_even(1000 * sum((cost_musd IS NULL)::INTEGER) / count(*), 0) / 10 AS cost_missing_pct
FROM clean_launches
