SELECT min_count, count(size) AS families_kept, coalesce(sum(size), 0)::BIGINT AS launches_kept,
    launches_kept / (SELECT nullif(count(*), 0) FROM clean_launches) AS coverage
FROM (VALUES (10), (15), (20), (25)) cuts(min_count)
LEFT JOIN (SELECT count(*) AS size FROM clean_launches GROUP BY rocket_family) ON size > min_count
GROUP BY min_count
