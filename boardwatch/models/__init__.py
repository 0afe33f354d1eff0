"""Forecasting and clustering models trained on historical data with Spark ML."""
