SELECT launch_id,
    count(*) OVER vehicle AS vehicle_prior_flights,
    coalesce(avg(mission_success) OVER vehicle, avg(mission_success) OVER ()) AS vehicle_prior_success_rate,
    count(*) OVER site AS site_prior_flights,
    coalesce(avg(mission_success) OVER site, avg(mission_success) OVER ()) AS site_prior_success_rate,
    count(*) OVER nation AS country_prior_flights,
    coalesce(avg(mission_success) OVER nation, avg(mission_success) OVER ()) AS country_prior_success_rate,
    date_sub('hour', min(launch_date) OVER (PARTITION BY rocket_family), launch_date) // 24 AS vehicle_age_days
FROM clean_launches
WINDOW
    vehicle AS (PARTITION BY rocket_family ORDER BY launch_date, launch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    site AS (PARTITION BY launch_site ORDER BY launch_date, launch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    nation AS (PARTITION BY country ORDER BY launch_date, launch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
