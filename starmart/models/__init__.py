"""Scoring, clustering, recommendation and forecasting models trained on historical bank data."""
