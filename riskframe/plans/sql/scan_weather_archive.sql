WITH files AS (
    SELECT file_name, try_cast(content AS JSON) AS document
    FROM weather_files
    WHERE regexp_full_match(file_name, '.+_\d{4}s\.json')
), arrays AS (
    SELECT file_name, json_extract(document, '$[*]') AS days FROM files WHERE json_type(document) = 'ARRAY'
), elements AS (
    SELECT file_name, generate_subscripts(days, 1)::INTEGER AS record_no, unnest(days) AS day
    FROM arrays
    WHERE len(list_filter(days, lambda element: coalesce(json_type(element), 'NULL') <> 'OBJECT')) = 0
)
SELECT file_name, record_no,
    replace(file_name[:-12], '_', ' ') AS site_key,
    file_name[-10:-7]::INTEGER AS chunk_start,
    CASE WHEN regexp_full_match(day ->> 'date', '\d{4}-\d\d-\d\d') THEN try_cast(day ->> 'date' AS DATE) END AS date,
    try_cast((day -> 'wind_speed_max_kmh')::VARCHAR AS DOUBLE) AS wind_speed_max_kmh,
    try_cast((day -> 'temp_max_c')::VARCHAR AS DOUBLE) AS temp_max_c,
    try_cast((day -> 'precipitation_mm')::VARCHAR AS DOUBLE) AS precipitation_mm
FROM elements
