SELECT scenario_id, p AS success_probability, risk_score_0_100 FROM scenario_scores
