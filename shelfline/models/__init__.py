"""Trained models. Each first filters its input to a cutoff date to prevent leakage of future data."""
