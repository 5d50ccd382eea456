"""Forecasting models, hyperparameter tuning and the model registry."""
