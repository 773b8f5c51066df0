WITH latest AS (
    SELECT f.site_key, date, wind_speed_max_kmh, temp_max_c, precipitation_mm, response_id
    FROM flatten_weather f
    JOIN usable_responses USING (response_id)
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f.site_key, date ORDER BY fetched_at DESC, response_id DESC, record_no) = 1
)
SELECT *, 'replaced' AS action FROM latest SEMI JOIN union_weather USING (site_key, date)
UNION ALL
SELECT *, 'inserted' FROM latest ANTI JOIN union_weather USING (site_key, date)
UNION ALL
SELECT * EXCLUDE (chunk_start), NULL, 'kept' FROM union_weather ANTI JOIN latest USING (site_key, date)
