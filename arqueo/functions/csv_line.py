"""Strict parsing of a single CSV line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|[^,"]*+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_AFTER_COMMA = f',"?((?<="){_QUOTED_CONTENT}|[^,"]*+)"?'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields, or return null if its quoting is malformed.

    A field containing a comma or quote must be fully quoted, with inner quotes doubled. Spark's CSV
    reader tolerates stray and unclosed quotes, which would let a corrupt line load as valid data.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CONTENT_AFTER_COMMA), 1
    )
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_WELL_FORMED), unescaped
    )
