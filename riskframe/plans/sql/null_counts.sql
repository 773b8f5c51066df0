WITH launch_counts AS (SELECT 'launches' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM clean_launches),
    feature_counts AS (SELECT 'features' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM build_features)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (SELECT * FROM launch_counts UNION ALL BY NAME SELECT * FROM feature_counts)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
