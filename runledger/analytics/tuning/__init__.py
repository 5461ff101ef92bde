"""Hyperparameter tuning analytics: values tried, changes between runs and effects on scores."""
