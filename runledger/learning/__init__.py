"""Models trained on the run history for risk scoring, forecasting, clustering and recommendations."""
