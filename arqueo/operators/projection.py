"""An optimization barrier that prevents repeated evaluation of expensive columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` so that downstream filters reuse their values instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a parsed field
    that is both filtered on and selected gets parsed several times. A filter cannot be pushed below the
    generator that emits its column, and a one-element generator adds neither rows nor a stage.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )
