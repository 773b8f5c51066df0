WITH numbered AS (
    SELECT position, launch_id, launch_date, rocket_family, vehicle_age_days
    FROM chronological_index
    JOIN vehicle_age USING (launch_id)
)
SELECT 'first' AS selection, * FROM numbered WHERE position < 15
UNION ALL
(SELECT 'youngest', * FROM numbered ORDER BY vehicle_age_days, position LIMIT 5)
UNION ALL
SELECT 'spot', * FROM numbered WHERE position IN (0, 100, 500, 1000, (SELECT max(position) FROM numbered))
