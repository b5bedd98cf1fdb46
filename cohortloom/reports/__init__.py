"""Summary, audit and screening reports for the cohorts and their source data."""
