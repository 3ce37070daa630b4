"""Compute and publish executive KPIs and dashboard metrics."""
