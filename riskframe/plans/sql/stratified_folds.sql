-- The k-th launch of a class, in time order, takes the class's k-th smallest dealt fold.
WITH training AS (
    SELECT launch_id, mission_success, row_number() OVER (PARTITION BY mission_success ORDER BY position) AS place,
        min(position) OVER (PARTITION BY mission_success) AS class_start
    FROM clean_launches
    JOIN time_split USING (launch_id)
    WHERE split = 'train'
), dealt AS (
    SELECT mission_success, ((row_number() OVER (ORDER BY class_start) - 1) % 5)::INTEGER AS fold FROM training
)
SELECT launch_id, mission_success, fold
FROM training
JOIN (SELECT *, row_number() OVER (PARTITION BY mission_success ORDER BY fold) AS place FROM dealt)
    USING (mission_success, place)
