WITH rows_to_score AS (
    SELECT concat_ws(':', scenario_id, wind_kmh, vehicle_rate_pct) AS row_key,
        * REPLACE (true AS weather_available, wind_kmh AS wind_speed_max_kmh, vehicle_rate_pct / 100 AS vehicle_prior_success_rate)
    FROM scenario_defaults,
        unnest([0, 20, 40, 60, 80, 100]) winds(wind_kmh),
        unnest([50, 80, 90, 100]) rates(vehicle_rate_pct)
    WHERE scenario_id IN (SELECT scenario_id FROM scenarios WHERE base_id IS NULL)
)
SELECT scenario_id, wind_kmh, vehicle_rate_pct, p AS success_probability, risk_score_0_100, risk_band
FROM (
    -- include: model_scores
)
