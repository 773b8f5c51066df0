-- Every raw row with its typed columns. [\s\v\x85\pZ] is Unicode white space.
WITH fields AS (
    SELECT *,
        replace(datum, ' UTC', '') AS date_text,
        regexp_replace(
            regexp_replace(split_part(detail, '|', 1), '(?i)(^|[^\pL\pN_])block[\s\v\x85\pZ]*\d+($|[^\pL\pN_])', '\1\2', 'g'),
            '(?i)(^|[^\pL\pN_])block[\s\v\x85\pZ]*\d+($|[^\pL\pN_])', '\1\2', 'g') AS vehicle,
        list_transform(
            [string_split(detail, '|')[2], string_split(location, ',')[-1], string_split(location, ',')[1], rocket],
            lambda field: regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS stripped
    FROM raw_launches
)
SELECT * EXCLUDE (date_text, vehicle, stripped),
    CASE WHEN regexp_full_match(date_text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d, \d{4}( ([01]\d|2[0-3]):\d\d)?')
        THEN try_strptime(date_text[5:], ['%b %d, %Y %H:%M', '%b %d, %Y']) END AS launch_date,
    year(launch_date)::INTEGER AS year,
    (year(launch_date) // 10 * 10)::INTEGER AS decade,
    coalesce(nullif(trim(regexp_replace(vehicle, '[\s\v\x85\pZ]+', ' ', 'g')), ''), 'unknown') AS rocket_family,
    coalesce(stripped[1], 'unknown') AS payload_desc,
    coalesce(stripped[2], 'unknown') AS country,
    coalesce(stripped[3], 'unknown') AS launch_site,
    CASE WHEN regexp_full_match(replace(stripped[4], ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(replace(stripped[4], ',', '') AS DOUBLE))
        THEN replace(stripped[4], ',', '')::DOUBLE END AS cost_musd,
    CASE WHEN lower(status_mission) = 'success' THEN 1
        WHEN lower(status_mission) IN ('failure', 'partial failure', 'prelaunch failure') THEN 0 END AS mission_success
FROM fields
