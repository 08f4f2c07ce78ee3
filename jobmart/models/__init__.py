"""Forecasting and clustering models trained on the job log."""
