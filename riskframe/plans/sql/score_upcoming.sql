WITH records AS (
    SELECT launch_id, launch_date, decade, rocket_family, mission_success,
        if(count(mission_success) OVER (PARTITION BY rocket_family) < 10, 'other', rocket_family) AS rocket_family_grouped,
        if(count(mission_success) OVER (PARTITION BY launch_site) < 10, 'other', launch_site) AS launch_site_grouped,
        if(count(mission_success) OVER (PARTITION BY country) < 10, 'other', country) AS country_grouped,
        count(mission_success) OVER vehicle AS vehicle_prior_flights,
        coalesce(avg(mission_success) OVER vehicle, avg(mission_success) OVER ()) AS vehicle_prior_success_rate,
        count(mission_success) OVER site AS site_prior_flights,
        coalesce(avg(mission_success) OVER site, avg(mission_success) OVER ()) AS site_prior_success_rate,
        count(mission_success) OVER nation AS country_prior_flights,
        coalesce(avg(mission_success) OVER nation, avg(mission_success) OVER ()) AS country_prior_success_rate,
        coalesce(date_sub('hour', min(launch_date) FILTER (mission_success IS NOT NULL) OVER vehicle, launch_date) // 24, 0)
            AS vehicle_age_days
    FROM parsed_launches
    WHERE launch_date IS NOT NULL AND (mission_success IS NOT NULL OR status_mission IS NULL)
    WINDOW
        vehicle AS (PARTITION BY rocket_family ORDER BY launch_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        site AS (PARTITION BY launch_site ORDER BY launch_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
        nation AS (PARTITION BY country ORDER BY launch_date RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), rows_to_score AS (
    SELECT launch_id AS row_key, *
    FROM records
    JOIN family_capacities USING (rocket_family)
    JOIN launch_weather USING (launch_id)
    WHERE mission_success IS NULL
)
SELECT launch_id, launch_date, rocket_family_grouped, launch_site_grouped, country_grouped,
    vehicle_prior_flights, vehicle_prior_success_rate, site_prior_flights, site_prior_success_rate,
    country_prior_flights, country_prior_success_rate, vehicle_age_days, weather_available,
    p AS success_probability, risk_score_0_100
FROM (
    -- include: model_scores
)
