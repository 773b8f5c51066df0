WITH years AS (
    SELECT *, unnest(generate_series(year(first_launch_day), year(last_launch_day))) AS year FROM facility_spans
)
SELECT site_key, min(year)::INTEGER AS chunk_start, max(year)::INTEGER AS chunk_end,
    make_date(min(year), 1, 1) AS start_date, make_date(max(year), 12, 31) AS end_date,
    replace(site_key, ' ', '_') || '_' || min(year) || 's.json' AS file_name,
    lat, lon, first_launch_day, last_launch_day
FROM years
GROUP BY site_key, lat, lon, first_launch_day, last_launch_day, year // 10
