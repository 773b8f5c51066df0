-- One row per launch and numeric model input; place numbers the inputs from 0.
SELECT launch_id, split, unnest(range(14)) AS place,
    unnest(['payload_capacity_kg', 'payload_capacity_known', 'vehicle_prior_flights', 'vehicle_prior_success_rate',
        'site_prior_flights', 'site_prior_success_rate', 'country_prior_flights', 'country_prior_success_rate',
        'vehicle_age_days', 'decade', 'weather_available', 'wind_speed_max_kmh', 'temp_max_c', 'precipitation_mm']) AS feature,
    unnest([payload_capacity_kg, payload_capacity_known::INTEGER, vehicle_prior_flights, vehicle_prior_success_rate,
        site_prior_flights, site_prior_success_rate, country_prior_flights, country_prior_success_rate,
        vehicle_age_days, decade, weather_available::INTEGER, wind_speed_max_kmh, temp_max_c, precipitation_mm]) AS value
FROM build_features
JOIN time_split USING (launch_id)
