"""Strict parsing of string columns to declared types, regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# A plain cast is too permissive: it accepts NaN, 1d and digits wrapped in control characters as
# numbers. Each parser therefore validates the string before casting.
_INTEGER = """
    IF(contains('+-0123456789', substr({text}, 1, 1))
       AND contains('0123456789', substr({text}, -1)),
       try_cast({text} AS {type}), NULL)"""
_DOUBLE = r"""
    IF({text} RLIKE r'\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z'
       AND abs(try_cast({text} AS DOUBLE)) < double('inf'),
       try_cast({text} AS DOUBLE), NULL)"""
_COMPACT_DATE = r"""
    IF({text} RLIKE r'\A(?!0000)[0-9]{{8}}\z',
       try_cast(concat_ws('-', left({text}, 4), substr({text}, 5, 2), substr({text}, 7)) AS DATE),
       NULL)"""
_ISO_DATE = r"""
    IF({text} RLIKE r'\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z',
       try_cast({text} AS DATE), NULL)"""
_TIMESTAMP = r"""
    IF({text} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{{1,6}})?)?)?\z',
       try_cast({text} AS TIMESTAMP_NTZ), NULL)"""
_PARSERS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "double": _DOUBLE,
    "timestamp_ntz": _TIMESTAMP,
}


def parse_field(column: str, data_type: DataType, compact_dates: bool = True) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values.

    Dates are ``yyyyMMdd`` if ``compact_dates``, else ``yyyy-MM-dd``. Timestamps always use the
    latter format and have no time zone. Surrounding spaces are trimmed, except for the string
    type, which is returned unchanged.
    """
    type_name = data_type.simpleString()
    if type_name == "string":
        return F.col(column)
    parsers = _PARSERS | {"date": _COMPACT_DATE if compact_dates else _ISO_DATE}
    return F.expr(parsers[type_name].format(text=f"trim({column})", type=type_name))
