SELECT launch_id, launch_date, row_number() OVER (ORDER BY launch_date, launch_id) - 1 AS position FROM clean_launches
