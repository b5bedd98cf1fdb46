"""Registry of queries by name: DataFrame functions that require only ``spark`` and ``source``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortloom.models import balancing, imputation, labs, selection, sparse
from cohortloom.plans import conversion, designs, exports, hospital, jobs, omop, runs
from cohortloom.reports import (
    audits,
    estimates,
    exploration,
    portability,
    screening,
    summaries,
)
from cohortloom.vocabulary import agreement, hierarchy, loads, releases

_MODULES = (
    *(loads, releases, hierarchy, agreement),
    *(omop, hospital, designs, jobs, runs, exports, conversion),
    *(summaries, exploration, screening, audits, estimates, portability),
    *(labs, sparse, selection, balancing, imputation),
)


def _is_query(function: object) -> bool:
    if not inspect.isfunction(function):
        return False
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "source"] and signature.return_annotation == "DataFrame"
    )


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if _is_query(function) and function.__module__ == module.__name__
}
