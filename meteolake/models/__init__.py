"""Models trained on the readings: forecasting, imputation and climate clustering."""
