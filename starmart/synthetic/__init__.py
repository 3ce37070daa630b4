"""Seeded synthetic data and defect injection for load testing and validating quality checks."""
