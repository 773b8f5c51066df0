SELECT scenario_id, submitted_at, success_probability, failure_probability, risk_score_0_100, risk_band, predicted_label
FROM scenarios
JOIN score_scenarios USING (scenario_id)
