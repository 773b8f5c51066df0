SELECT launch_id, launch_site, country FROM parsed_launches
