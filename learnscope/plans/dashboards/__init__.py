"""Reporting tables for the executive and segment dashboards."""
