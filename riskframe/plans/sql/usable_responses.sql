WITH answered AS (
    SELECT DISTINCT * EXCLUDE (body), try_cast(body AS JSON) AS document FROM weather_responses WHERE http_status = 200
)
SELECT * EXCLUDE (document),
    json_extract_string(document, '$.daily.time[*]') AS days,
    json_extract(document, '$.daily.windspeed_10m_max[*]') AS winds,
    json_extract(document, '$.daily.temperature_2m_max[*]') AS temperatures,
    json_extract(document, '$.daily.precipitation_sum[*]') AS precipitations
FROM answered
WHERE json_type(document) = 'OBJECT'
    AND len(days) = len(winds) AND len(days) = len(temperatures) AND len(days) = len(precipitations)
