SELECT launch_id,
    count(*) OVER vehicle AS vehicle_prior_flights,
    coalesce(avg(mission_success) OVER vehicle, avg(mission_success) OVER world, 0.9) AS vehicle_prior_success_rate,
    count(*) OVER site AS site_prior_flights,
    coalesce(avg(mission_success) OVER site, avg(mission_success) OVER world, 0.9) AS site_prior_success_rate,
    count(*) OVER nation AS country_prior_flights,
    coalesce(avg(mission_success) OVER nation, avg(mission_success) OVER world, 0.9) AS country_prior_success_rate
FROM clean_launches
WINDOW
    world AS (ORDER BY launch_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    vehicle AS (PARTITION BY rocket_family ORDER BY launch_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    site AS (PARTITION BY launch_site ORDER BY launch_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
    nation AS (PARTITION BY country ORDER BY launch_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
