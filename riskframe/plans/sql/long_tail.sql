WITH sizes AS (
    SELECT count(*) AS size, row_number() OVER (ORDER BY count(*) DESC) AS place FROM clean_launches GROUP BY rocket_family
)
SELECT coalesce(sum(size), 0)::BIGINT AS launches, count(*) AS families, count(*) FILTER (size = 1) AS families_with_1,
    count(*) FILTER (size <= 5) AS families_up_to_5, count(*) FILTER (size <= 15) AS families_up_to_15,
    coalesce(sum(size) FILTER (place <= 20), 0)::BIGINT AS top_20_launches,
    sum(size) FILTER (place <= 20) / sum(size) AS top_20_share
FROM sizes
