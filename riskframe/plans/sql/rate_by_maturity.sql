SELECT decade, (vehicle_age_days // 365)::INTEGER AS service_year, count(*) AS launches,
    count(DISTINCT rocket_family) AS families, avg(mission_success) AS success_rate,
    avg(vehicle_prior_success_rate) AS mean_prior_success_rate
FROM clean_launches
JOIN track_records USING (launch_id)
GROUP BY ALL
