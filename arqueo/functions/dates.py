"""Strict parsing of legacy date formats, and arithmetic on timezone-naive timestamps."""

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_like,
    replace,
    substring,
    trim,
    when,
)

from arqueo.functions.text import PADDING_PATTERN, is_blank, trim_padding

# Date formats used in legacy files: year-first or day-first, never month-first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy", "dd/MM/yyyy")

# Write JSON timestamps with microsecond precision; Spark defaults to milliseconds.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_YEAR = r"(?!0000)\d{4}"
_YEAR_FIRST = rf"^{PADDING_PATTERN}{_YEAR}([-/])\d\d\1\d\d{PADDING_PATTERN}\z"
_DAY_FIRST = rf"^{PADDING_PATTERN}\d\d([-/])\d\d\1{_YEAR}{PADDING_PATTERN}\z"


def parse_date(text: Column | str) -> Column:
    """Parse a date in one of ``DATE_FORMATS``, or return null if it is invalid.

    Day and month are never swapped or rolled over. Reordering to ISO format and casting is much
    cheaper than trying four parsers that throw on failure.
    """
    trimmed = when(octet_length(text) == len(DATE_FORMATS[0]), trim(text)).otherwise(
        trim_padding(text)
    )
    iso_date = concat_ws(
        "-",
        substring(trimmed, 7, 4),
        substring(trimmed, 4, 2),
        substring(trimmed, 1, 2),
    )
    return (
        when(regexp_like(text, lit(_YEAR_FIRST)), replace(text, lit("/"), lit("-")))
        .when(regexp_like(text, lit(_DAY_FIRST)), iso_date)
        .try_cast("date")
    )


def detect_date_format(text: Column | str) -> Column:
    """Return the matching date format, ``blank`` or ``other``, without validating the date itself."""
    detected = when(is_blank(text), "blank")
    for date_format in DATE_FORMATS:
        pattern = re.sub("[yMd]", r"\\d", date_format)
        detected = detected.when(
            regexp_like(text, lit(rf"^{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z")),
            date_format,
        )
    return detected.otherwise("other")


def periods_since_year_one(timestamp: Column | str, period: timedelta) -> Column:
    """Count the whole periods from 0001-01-01 to ``timestamp``, independent of the session time zone."""
    elapsed = (col(timestamp) if isinstance(timestamp, str) else timestamp) - expr(
        "TIMESTAMP_NTZ '0001-01-01'"
    )
    return call_function("div", elapsed, lit(period))
