"""Outcome models trained on the feature matrices, and covariate balancing between cohorts."""
