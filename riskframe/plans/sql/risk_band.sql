SELECT risk_band, count(*) AS scenarios, min(risk_score_0_100) AS lowest_score, max(risk_score_0_100) AS highest_score
FROM scenario_scores
GROUP BY risk_band
