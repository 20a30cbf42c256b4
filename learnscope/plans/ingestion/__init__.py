"""Data ingestion and export: CSV files, incremental deliveries and corrections."""
