SELECT launch_id, site_key, lat, lon
FROM clean_launches
LEFT JOIN facilities ON contains(lower(location), lower(site_key))
QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY priority) = 1
