"""Data quality audit logging, quarantining and profiling."""
