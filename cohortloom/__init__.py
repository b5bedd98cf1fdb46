"""Cohorts, point-in-time features and labelled matrices from patient events, on Spark."""

from cohortloom.sources.store import TableStore
from cohortloom.sources.tables import Tables, open_tables
from cohortloom.study import Criteria, Lab, Outcome, Study

__all__ = ["Criteria", "Lab", "Outcome", "Study", "TableStore", "Tables", "open_tables"]
