"""Exploratory data profiling."""
