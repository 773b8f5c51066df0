WITH rows_to_score AS (SELECT launch_id AS row_key, * FROM build_features)
SELECT launch_id, launch_date, mission_success, p AS success_probability, risk_score_0_100
FROM (
    -- include: model_scores
)
