"""Customer lifecycle analytics: segment history, cohorts and engagement."""
