SELECT launch_id, launch_date, rocket_family, mission_success,
    row_number() OVER (ORDER BY md5('42:' || launch_id), launch_id)::INTEGER AS rank
FROM clean_launches
QUALIFY rank <= 100
