"""Forecasting and classification models, each trained only on data available at a cutoff."""
