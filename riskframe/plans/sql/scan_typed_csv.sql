SELECT launch_id, launch_date, year, decade, rocket_family, payload_desc, country, launch_site, cost_musd, mission_success
FROM clean_launches
