"""Persisted tables that are loaded incrementally, without a full rebuild."""
