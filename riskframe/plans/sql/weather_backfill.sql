WITH stored AS (
    SELECT file_name, count(record_no) AS records
    FROM weather_files
    LEFT JOIN scan_weather_archive USING (file_name)
    GROUP BY ALL
), earliest AS (
    SELECT site_key, chunk_start, chunk_end, response_id, len(days) AS records
    FROM usable_responses
    QUALIFY row_number() OVER (PARTITION BY site_key, chunk_start, chunk_end ORDER BY fetched_at, response_id) = 1
)
SELECT site_key, chunk_start, chunk_end,
    CASE WHEN s.records IS NOT NULL THEN 'cached' WHEN e.records IS NOT NULL THEN 'fetched' ELSE 'failed' END AS status,
    CASE WHEN s.records IS NULL THEN e.response_id END AS response_id,
    coalesce(s.records, e.records, 0) AS records
FROM chunk_manifest
LEFT JOIN stored s USING (file_name)
LEFT JOIN earliest e USING (site_key, chunk_start, chunk_end)
