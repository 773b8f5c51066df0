WITH checked AS (
    SELECT scenario_id, list_filter([
        CASE WHEN rocket_family_grouped NOT IN (
            SELECT value FROM category_codes WHERE column_name = 'rocket_family_grouped') THEN 'rocket_family_grouped' END,
        CASE WHEN launch_site_grouped NOT IN (
            SELECT value FROM category_codes WHERE column_name = 'launch_site_grouped') THEN 'launch_site_grouped' END,
        CASE WHEN country_grouped NOT IN (
            SELECT value FROM category_codes WHERE column_name = 'country_grouped') THEN 'country_grouped' END,
        CASE WHEN payload_capacity_kg NOT BETWEEN 0 AND 65000 THEN 'payload_capacity_kg' END,
        CASE WHEN vehicle_prior_flights NOT BETWEEN 0 AND 300 THEN 'vehicle_prior_flights' END,
        CASE WHEN NOT isnan(vehicle_prior_success_rate)
            AND vehicle_prior_success_rate NOT BETWEEN 0 AND 1 THEN 'vehicle_prior_success_rate' END,
        CASE WHEN site_prior_flights NOT BETWEEN 0 AND 500 THEN 'site_prior_flights' END,
        CASE WHEN NOT isnan(site_prior_success_rate)
            AND site_prior_success_rate NOT BETWEEN 0 AND 1 THEN 'site_prior_success_rate' END,
        CASE WHEN country_prior_flights < 0 THEN 'country_prior_flights' END,
        CASE WHEN NOT isnan(country_prior_success_rate)
            AND country_prior_success_rate NOT BETWEEN 0 AND 1 THEN 'country_prior_success_rate' END,
        CASE WHEN vehicle_age_days NOT BETWEEN 0 AND 20000 THEN 'vehicle_age_days' END,
        CASE WHEN decade NOT IN (1960, 1970, 1980, 1990, 2000, 2010, 2020) THEN 'decade' END,
        CASE WHEN NOT isnan(wind_speed_max_kmh)
            AND (wind_speed_max_kmh NOT BETWEEN 0 AND 100 OR weather_available IS NOT TRUE) THEN 'wind_speed_max_kmh' END,
        CASE WHEN NOT isnan(temp_max_c)
            AND (temp_max_c NOT BETWEEN -20 AND 45 OR weather_available IS NOT TRUE) THEN 'temp_max_c' END,
        CASE WHEN NOT isnan(precipitation_mm)
            AND (precipitation_mm NOT BETWEEN 0 AND 100 OR weather_available IS NOT TRUE) THEN 'precipitation_mm' END
    ], lambda name: name IS NOT NULL) AS faulty
    FROM scenarios
)
SELECT scenario_id, len(faulty) = 0 AS accepted, len(faulty)::INTEGER AS faults,
    coalesce(array_to_string(faulty, ','), '') AS faulty_inputs
FROM checked
