SELECT scenario_id,
    coalesce(rocket_family_grouped, 'other') AS rocket_family_grouped,
    coalesce(launch_site_grouped, 'other') AS launch_site_grouped,
    coalesce(country_grouped, 'other') AS country_grouped,
    coalesce(payload_capacity_kg, 9000) AS payload_capacity_kg,
    coalesce(payload_capacity_known, false) AS payload_capacity_known,
    coalesce(vehicle_prior_flights, 0) AS vehicle_prior_flights,
    coalesce(if(isnan(vehicle_prior_success_rate), NULL, vehicle_prior_success_rate), 0.9) AS vehicle_prior_success_rate,
    coalesce(site_prior_flights, 0) AS site_prior_flights,
    coalesce(if(isnan(site_prior_success_rate), NULL, site_prior_success_rate), 0.9) AS site_prior_success_rate,
    coalesce(country_prior_flights, 0) AS country_prior_flights,
    coalesce(if(isnan(country_prior_success_rate), NULL, country_prior_success_rate), 0.9) AS country_prior_success_rate,
    coalesce(vehicle_age_days, 0) AS vehicle_age_days,
    coalesce(decade, 2020) AS decade,
    coalesce(weather_available, false) AS weather_available,
    if(isnan(wind_speed_max_kmh), NULL, wind_speed_max_kmh) AS wind_speed_max_kmh,
    if(isnan(temp_max_c), NULL, temp_max_c) AS temp_max_c,
    if(isnan(precipitation_mm), NULL, precipitation_mm) AS precipitation_mm
FROM scenarios
