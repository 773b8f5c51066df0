WITH rows_to_score AS (SELECT scenario_id AS row_key, * FROM scenario_defaults)
SELECT * EXCLUDE (row_key)
FROM (
    -- include: model_scores
)
