SELECT count(*) AS launches, min(launch_date) AS first_launch, max(launch_date) AS last_launch,
    avg(mission_success) AS success_rate, count(DISTINCT rocket_family) AS families,
    count(DISTINCT launch_site) AS sites, count(DISTINCT country) AS countries
FROM clean_launches
