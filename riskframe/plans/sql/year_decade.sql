SELECT launch_id, year, decade FROM parsed_launches
