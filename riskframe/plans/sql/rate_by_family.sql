SELECT rocket_family_grouped, count(*) AS launches, avg(mission_success) AS success_rate,
    row_number() OVER (ORDER BY count(*) DESC, rocket_family_grouped)::INTEGER AS rank
FROM build_base_features
WHERE rocket_family_grouped <> 'other'
GROUP BY rocket_family_grouped
QUALIFY rank <= 10
