WITH rows_to_score AS (SELECT launch_id AS row_key, * FROM build_features)
SELECT decade, risk_band, count(*) AS launches, count(*) FILTER (mission_success = 0) AS failures,
    failures / launches AS failure_rate, avg(1 - p) AS mean_failure_probability,
    count(*) FILTER (1 - p >= 0.24) AS flagged, count(*) FILTER (1 - p >= 0.24 AND mission_success = 0) AS caught
FROM (
    -- include: model_scores
)
WHERE p IS NOT NULL
GROUP BY decade, risk_band
