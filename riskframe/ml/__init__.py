"""Estimators and models: feature encoding, training, calibration and forest persistence."""
