"""Data quality jobs that detect and quarantine invalid rows."""
