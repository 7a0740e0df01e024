"""Read text files as numbered lines, regardless of how each file is split across tasks.

A delivery is either a single file or an ``archivo=<name>`` folder of part files ordered by name, which
allows very large deliveries to be written in parallel. A delivery in a subfolder is named
``<name> (<subfolder>)``, so deliveries that share a name are all loaded and still sort by that name.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    col,
    count,
    element_at,
    expr,
    format_string,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    size,
    split,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from arqueo.sources.files import ALL_FILES_OPTIONS, Folder
from arqueo.sources.scratch import stage

_SPLIT_COLUMNS = ["file_path", "file_block_start"]
# Spark treats every path as a glob pattern, so these characters must be escaped.
_WILDCARD = re.compile(r"[*?\[\]{}\\]")


def read_lines(
    spark: SparkSession,
    path: str,
    line_separator: str | None = None,
    file_paths: list[str] | None = None,
) -> DataFrame:
    """Read numbered lines from the UTF-8 files under ``path``, or only ``file_paths``, with any line ending."""
    return number_lines(
        stage(
            with_read_order(scan_lines(spark.read, file_paths or path, line_separator))
        ),
        path,
    )


def list_new_files(deliveries_df: DataFrame, path: str) -> list[str]:
    """Return glob-escaped paths of the files under ``path`` whose ``archivo`` is not in ``deliveries_df``.

    No file is opened. The collected result is a subset of the listing Spark holds for any scan of the folder.
    """
    files_df = deliveries_df.sparkSession.read.load(
        path, "binaryFile", **ALL_FILES_OPTIONS
    )
    delivery_name = _delivery_name(
        col("_metadata.file_path"), Folder(deliveries_df.sparkSession, path)
    )
    named_files_df = files_df.select("path", delivery_name.alias("archivo"))
    new_files = (
        named_files_df.join(deliveries_df, "archivo", "left_anti")
        .select("path")
        .collect()
    )
    return [_WILDCARD.sub(r"\\\g<0>", row.path) for row in new_files]


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    line_separator: str | None = None,
) -> DataFrame:
    """Read raw lines with their file split metadata, in batch or streaming mode."""
    lines_df = (
        reader.schema("texto string")
        .options(**ALL_FILES_OPTIONS)
        .text(path, lineSep=line_separator)
    )
    return lines_df.select("texto", *(f"_metadata.{name}" for name in _SPLIT_COLUMNS))


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add a ``_read_order`` column. Must be applied before any filter or shuffle."""
    return lines_df.withColumn("_read_order", monotonically_increasing_id())


def number_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Number the lines read from ``path``, returning ``archivo``, ``numero``, ``linea`` and ``texto``.

    ``lines_df`` must be the staged output of ``with_read_order``. ``numero`` is the 1-based line number
    within a delivery, and ``linea`` is the line number across all deliveries. Only one row per split
    is sorted; the resulting offsets are joined back to the lines.
    """
    splits_df = (
        lines_df.groupBy(*_SPLIT_COLUMNS)
        .agg(F.max("_read_order").alias("last_read"), count("*").alias("lines"))
        .withColumn(
            "archivo",
            _delivery_name(col("file_path"), Folder(lines_df.sparkSession, path)),
        )
    )
    split_window = Window.orderBy("archivo", length("file_path"), *_SPLIT_COLUMNS)
    offsets_df = splits_df.select(
        *_SPLIT_COLUMNS,
        "archivo",
        (
            F.sum("lines").over(split_window.partitionBy("archivo")) - col("last_read")
        ).alias("in_delivery"),
        (F.sum("lines").over(split_window) - col("last_read")).alias("overall"),
    )
    return lines_df.join(stage(offsets_df), _SPLIT_COLUMNS).selectExpr(
        "archivo",
        "_read_order + in_delivery AS numero",
        "_read_order + overall AS linea",
        "texto",
    )


def write_deliveries(lines_df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``texto`` in ``numero`` order, partitioned by ``partition_by`` and then by delivery (``archivo``).

    Every delivery starts with its header (line 1), or with an empty line if the header is missing.
    """
    partition_columns = [*partition_by, "archivo"]
    headers_df = lines_df.groupBy(*partition_columns).agg(
        expr("coalesce(max(IF(numero = 1, texto, NULL)), '')").alias("texto")
    )
    (
        lines_df.filter("numero <> 1")
        .unionByName(headers_df, allowMissingColumns=True)
        .orderBy(*partition_columns, asc_nulls_first("numero"))
        .select(*partition_columns, "texto")
        .write.partitionBy(*partition_columns)
        .text(path, lineSep="\n")
    )


def _delivery_name(file_path: Column, root: Folder) -> Column:
    segments = split(file_path, "/+")
    root_depth = len(re.split("/+", root.uri.rstrip("/")))
    partition_value = regexp_extract(file_path, "/archivo=([^/]+)/[^/]+$", 1)
    # A folder name is escaped twice: as a partition value, then as part of a URI.
    name = _url_decode(
        when(partition_value != "", _url_decode(partition_value)).otherwise(
            element_at(segments, -1)
        )
    )
    subfolder_depth = greatest(
        size(segments) - root_depth - when(partition_value != "", 2).otherwise(1),
        lit(0),
    )
    subfolder = _url_decode(
        array_join(F.slice(segments, root_depth + 1, subfolder_depth), "/")
    )
    return when(
        subfolder_depth > 0, format_string("%s (%s)", name, subfolder)
    ).otherwise(name)


def _url_decode(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))
