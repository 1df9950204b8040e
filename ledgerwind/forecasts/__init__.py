"""Evaluation of logged forecasts against observed outcomes."""
