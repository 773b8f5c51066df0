SELECT m.*, vehicle_prior_flights, vehicle_prior_success_rate FROM filter_contains m JOIN track_records USING (launch_id)
