SELECT launch_id, vehicle_prior_flights, site_prior_flights, country_prior_flights FROM track_records
