WITH cells AS (
    SELECT split, feature, true AS is_numeric, value AS number, NULL::VARCHAR AS category FROM numeric_cells
    UNION ALL
    SELECT split, unnest(['rocket_family_grouped', 'launch_site_grouped', 'country_grouped']), false, NULL,
        unnest([rocket_family_grouped, launch_site_grouped, country_grouped])
    FROM build_features
    JOIN time_split USING (launch_id)
), counts AS (
    SELECT feature, is_numeric, number, category, number IS NOT NULL OR category IS NOT NULL AS given,
        count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'test') AS test
    FROM cells
    GROUP BY ALL
), sides AS (
    SELECT feature,
        sum(train * given::INTEGER)::BIGINT AS train_values, sum(test * given::INTEGER)::BIGINT AS test_values,
        sum(train * (NOT given)::INTEGER)::BIGINT AS train_missing,
        sum(test * (NOT given)::INTEGER)::BIGINT AS test_missing,
        min(number) FILTER (train > 0) AS lowest, max(number) FILTER (train > 0) AS highest
    FROM counts
    GROUP BY feature
), gaps AS (
    SELECT feature, is_numeric,
        abs(CASE WHEN is_numeric THEN sum(train) OVER so_far / train_values - sum(test) OVER so_far / test_values
            ELSE train / train_values - test / test_values END) AS gap,
        CASE WHEN number < lowest OR number > highest OR (NOT is_numeric AND train = 0) THEN test ELSE 0 END AS unseen
    FROM counts
    JOIN sides USING (feature)
    WHERE given AND train_values > 0 AND test_values > 0
    WINDOW so_far AS (PARTITION BY feature ORDER BY number)
)
SELECT feature, train_values, test_values, train_missing, test_missing,
    CASE WHEN bool_and(is_numeric) THEN max(gap) ELSE sum(gap) / 2 END AS distance, sum(unseen)::BIGINT AS unseen
FROM sides
LEFT JOIN gaps USING (feature)
GROUP BY ALL
