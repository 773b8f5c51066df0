SELECT launch_id, rocket_family_grouped, launch_site_grouped, country_grouped, payload_capacity_kg, payload_capacity_known,
    vehicle_prior_flights, vehicle_prior_success_rate, site_prior_flights, site_prior_success_rate,
    country_prior_flights, country_prior_success_rate, vehicle_age_days, decade,
    weather_available, wind_speed_max_kmh, temp_max_c, precipitation_mm, mission_success
FROM build_features
