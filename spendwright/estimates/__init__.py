"""Approximate and predictive analytics: sketches, predictions and forecasts."""
