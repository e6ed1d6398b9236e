"""Approximate and predictive analytics: sketches, samples, models and forecasts."""
