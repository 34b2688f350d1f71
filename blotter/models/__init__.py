"""Forecasting, classification and clustering models trained on historical incidents."""
