WITH positions AS (
    SELECT response_id, generate_subscripts(days, 1)::INTEGER AS record_no, site_key,
        unnest(days) AS day, unnest(winds) AS wind, unnest(temperatures) AS temperature, unnest(precipitations) AS rain
    FROM usable_responses
)
SELECT response_id, record_no, site_key,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS date,
    try_cast(wind::VARCHAR AS DOUBLE) AS wind_speed_max_kmh,
    try_cast(temperature::VARCHAR AS DOUBLE) AS temp_max_c,
    try_cast(rain::VARCHAR AS DOUBLE) AS precipitation_mm
FROM positions
