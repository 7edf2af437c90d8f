"""Earthquake catalogue jobs: summary statistics, duplicates, normality tests, correlations and distributions."""
