"""Taxi ride jobs: mask tips and compare imputation methods."""
