"""Forecasting, classification and clustering models trained on play data."""
