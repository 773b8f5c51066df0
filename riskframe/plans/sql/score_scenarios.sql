SELECT * EXCLUDE (p, risk_score_0_100, risk_band),
    round_even(p * 10000, 0) / 10000 AS success_probability,
    round_even((1 - p) * 10000, 0) / 10000 AS failure_probability,
    risk_score_0_100, risk_band,
    CASE WHEN 1 - p >= 0.24 THEN 'Failure' WHEN p IS NOT NULL THEN 'Success' END AS predicted_label
FROM scenario_scores
