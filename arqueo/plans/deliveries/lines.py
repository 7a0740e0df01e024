"""Layout detection, line parsing and file-level validation for delivered files."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    element_at,
    expr,
    lit,
    map_from_arrays,
    substring_index,
    when,
)

from arqueo.functions.csv_line import split_fields
from arqueo.functions.numbers import null_to_zero
from arqueo.plans.migration.layouts import Layout, data_lines
from arqueo.settings import ErrorCaps

LOADED = "LOADED"


def layout_name() -> Column:
    """Extract the layout name, which is the file name up to the first underscore."""
    return substring_index("archivo", "_", 1)


def split_lines(lines: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Split the data lines of files with a known layout into fields. Malformed lines keep their raw text instead."""
    field_counts = map_from_arrays(
        lit(list(layouts)), lit([len(layout.fields) for layout in layouts.values()])
    )
    is_malformed = ~array_size("fields").eqNullSafe(
        element_at(field_counts, col("layout"))
    )
    return (
        data_lines(lines.filter(layout_name().isin(*layouts)))
        .withColumns({"layout": layout_name(), "fields": split_fields(col("texto"))})
        .select(
            "archivo",
            "numero",
            "layout",
            is_malformed.alias("malformed"),
            when(~is_malformed, col("fields")).alias("fields"),
            when(is_malformed, col("texto")).alias("texto"),
        )
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse and validate the data lines of files with the given layout."""
    return layout.parse(
        layout.split(data_lines(lines.filter(layout_name() == layout.job)))
    )


def compute_file_statuses(
    file_names: DataFrame, parsed_dfs: Iterable[DataFrame], error_limits: ErrorCaps
) -> DataFrame:
    """Return line counts for each ``archivo`` in ``file_names``, with a load status based on ``error_limits``."""
    error_flag_exprs = (
        "archivo",
        "texto IS NOT NULL AS is_malformed",
        "texto IS NULL AND motivo IS NOT NULL AS is_invalid",
    )
    counts = (
        reduce(DataFrame.union, (df.selectExpr(*error_flag_exprs) for df in parsed_dfs))
        .groupBy("archivo")
        .agg(
            count("*").alias("data_lines"),
            count_if("is_malformed").alias("malformed"),
            count_if("is_invalid").alias("invalid"),
        )
    )
    status = (
        when(col("malformed") > lit(error_limits.malformed_lines), "CORRUPT")
        .when(col("invalid") > lit(error_limits.invalid_rows), "TOO_MANY_INVALID")
        .otherwise(LOADED)
    )
    return (
        file_names.join(counts, "archivo", "left")
        .withColumns(
            {
                name: null_to_zero(name)
                for name in ("data_lines", "malformed", "invalid")
            }
        )
        .withColumns({"layout": layout_name(), "status": status})
        .withColumn(
            "loaded",
            expr(f"IF(status = '{LOADED}', data_lines - malformed - invalid, 0)"),
        )
    )
