SELECT count(*) AS launches, avg(mission_success) AS success_rate, count(DISTINCT rocket_family_grouped) AS families_tracked,
    count(*) FILTER (payload_capacity_known) AS with_capacity, avg(payload_capacity_known::INTEGER) AS capacity_share,
    count(*) FILTER (weather_available) AS with_weather, avg(weather_available::INTEGER) AS weather_share
FROM build_features
