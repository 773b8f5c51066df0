SELECT launch_id, datum, launch_date FROM parsed_launches
