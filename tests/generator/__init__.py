"""Synthetic shop data generator with known customer profiles, for tests."""
