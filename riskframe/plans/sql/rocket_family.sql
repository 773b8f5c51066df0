SELECT launch_id, rocket_family FROM parsed_launches
