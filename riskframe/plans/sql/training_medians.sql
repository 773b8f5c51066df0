SELECT feature, coalesce(median(value) FILTER (split = 'train'), 0) AS fill_value,
    count(*) FILTER (split = 'train' AND value IS NULL) AS train_missing,
    count(*) FILTER (split = 'test' AND value IS NULL) AS test_missing
FROM numeric_cells
GROUP BY feature
