SELECT *
FROM (
    SELECT launch_id, split, feature, coalesce(value, fill_value) AS value
    FROM numeric_cells
    JOIN training_medians USING (feature)
)
PIVOT (any_value(value) FOR feature IN (
    'payload_capacity_kg', 'payload_capacity_known', 'vehicle_prior_flights', 'vehicle_prior_success_rate',
    'site_prior_flights', 'site_prior_success_rate', 'country_prior_flights', 'country_prior_success_rate',
    'vehicle_age_days', 'decade', 'weather_available', 'wind_speed_max_kmh', 'temp_max_c', 'precipitation_mm'))
