SELECT m.site_key, m.chunk_start, m.chunk_end,
    if(m.file_name IN (SELECT file_name FROM weather_files), 'short', 'absent') AS reason,
    stored_until
FROM chunk_manifest m
LEFT JOIN (SELECT file_name, max(date) AS stored_until FROM scan_weather_archive GROUP BY ALL) USING (file_name)
WHERE stored_until IS NULL OR stored_until < end_date
