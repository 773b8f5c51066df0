SELECT * EXCLUDE (site_key) FROM build_base_features JOIN launch_weather USING (launch_id)
