SELECT model_name, count(*)::INTEGER AS bins, avg(abs(mean_predicted_prob - fraction_of_positives)) AS mean_calibration_error,
    min(b.brier_score) AS brier_score
FROM calibration_curve
JOIN brier_score b USING (model_name)
GROUP BY model_name
