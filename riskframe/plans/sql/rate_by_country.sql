SELECT country_grouped, count(*) AS launches, avg(mission_success) AS success_rate,
    row_number() OVER (ORDER BY count(*) DESC, country_grouped)::INTEGER AS rank
FROM build_base_features
GROUP BY country_grouped
HAVING count(*) >= 10
QUALIFY rank <= 8
