SELECT launch_id, vehicle_prior_success_rate, site_prior_success_rate, country_prior_success_rate FROM track_records
