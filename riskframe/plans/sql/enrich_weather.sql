SELECT * FROM launch_weather SEMI JOIN clean_launches USING (launch_id)
