"""Regression and classification models that are fitted on the cluster and add their predictions as columns."""
