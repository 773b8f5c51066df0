SELECT rocket_family, count(*) AS launches, row_number() OVER (ORDER BY count(*) DESC, rocket_family)::INTEGER AS rank
FROM clean_launches
GROUP BY rocket_family
QUALIFY rank <= 20
