WITH coded AS (
    SELECT scenario_id, c.*
    FROM scenarios
    UNPIVOT INCLUDE NULLS (given FOR name IN (rocket_family_grouped, launch_site_grouped, country_grouped))
    JOIN category_codes c ON c.column_name = name AND c.value IN (given, 'other')
    QUALIFY row_number() OVER (PARTITION BY scenario_id, name ORDER BY c.value = 'other') = 1
)
SELECT scenario_id, f.code AS family_code, s.code AS site_code, c.code AS country_code,
    f.value AS rocket_family_grouped, s.value AS launch_site_grouped, c.value AS country_grouped
FROM (SELECT * FROM coded WHERE column_name = 'rocket_family_grouped') f
JOIN (SELECT * FROM coded WHERE column_name = 'launch_site_grouped') s USING (scenario_id)
JOIN (SELECT * FROM coded WHERE column_name = 'country_grouped') c USING (scenario_id)
