WITH standing AS (
    SELECT r.* EXCLUDE (file_id, record_no), file_id
    FROM ingest_launch_files r
    JOIN launch_files USING (file_id)
    WHERE launch_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1
), identical AS (
    SELECT * EXCLUDE (file_id) FROM standing INTERSECT SELECT * FROM raw_launches
)
SELECT *,
    CASE WHEN launch_id IN (SELECT launch_id FROM identical) THEN 'unchanged'
        WHEN launch_id IN (SELECT launch_id FROM raw_launches) THEN 'updated' ELSE 'inserted' END AS action
FROM standing
UNION ALL
SELECT *, NULL, 'unchanged' FROM raw_launches ANTI JOIN standing USING (launch_id)
